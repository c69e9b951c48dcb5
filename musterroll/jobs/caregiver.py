"""The caregiver job: bootstrap the table from the roster, then upsert the feed incrementally."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit

from musterroll.config import Rules
from musterroll.functions.records import is_primary
from musterroll.jobs.history import Run, RunHistory
from musterroll.jobs.merging import KEY, merge_by_edipi
from musterroll.jobs.summaries import edipi_owners
from musterroll.jobs.workspace import CAREGIVER, Workspace
from musterroll.operators.joins import found_in
from musterroll.operators.merge import upsert_if_newer
from musterroll.plans import caregivers
from musterroll.schemas import CAREGIVER_TABLE, EVENT_TIME_COLUMN
from musterroll.session import run_concurrently
from musterroll.sources.landing import Backlog, CaregiverFolder
from musterroll.sources.scratch import ScratchFolder
from musterroll.sources.stored_table import QUARANTINE, ROWS, StoredTable

JOB = "caregiver"
HISTORY = "caregiver_run_history"

# Table part that stores the updates released from quarantine.
RELEASED = "released"

_log = logging.getLogger(__name__)


def history_in(table: StoredTable) -> RunHistory:
    """Return the job's run history, which has one record per watermark."""
    return RunHistory(table, JOB, key="watermark_ms")


def take(
    records: DataFrame, backlog: Backlog, rules: Rules, scratch: ScratchFolder
) -> tuple[DataFrame, Run]:
    """Materialize the output of `caregivers.deduplicate_and_flag_latest` and build its `Run`."""
    deduplicated, metrics = scratch.save_measured(
        caregivers.deduplicate_and_flag_latest(records),
        taken=F.sum("copy_count"),
        deduplicated=count_if("newest"),
    )
    counts = metrics["taken"] or 0, metrics["deduplicated"]
    return deduplicated, Run(
        JOB, rules.run_date, backlog.until_ms, backlog.file_count, *counts
    )


def check_inputs(workspace: Workspace) -> None:
    """Raise if a roster or feed file that the next `run` would read is missing a column."""
    if not workspace.table(CAREGIVER).exists():
        workspace.caregiver_roster()
    feed = workspace.caregiver_feed()
    feed.read(_get_backlog(workspace, feed))


def load_roster(workspace: Workspace, owners: DataFrame | None = None) -> DataFrame:
    """Overwrite the table with the roster's eligible cases. Returns the table.

    This clears the table's last-run metadata, so the next run reads the feed from the roster
    date regardless of the run history.
    """
    owners = edipi_owners(workspace) if owners is None else owners
    rows = caregivers.build_initial_rows(
        workspace.caregiver_roster(), owners, workspace.rules
    )
    table = workspace.table(CAREGIVER)
    table.commit(replace={ROWS: rows}, notes={JOB: None})
    return table.read()


def run(
    workspace: Workspace,
    feed: CaregiverFolder | None = None,
    *,
    file_by_file: bool = False,
    with_endings: bool = False,
) -> DataFrame:
    """Load the roster if the table is missing, then upsert the new feed files. Returns the table.

    Conflicting updates to an existing EDIPI are quarantined.

    Args:
        feed: Overrides the configured landing folder.
        file_by_file: Produce the same result as one run per file, in a single write.
        with_endings: Evaluate each caregiver in the new files against their full case history.
            Writes the latest open case, or the latest termination if none is open. Reads the
            whole feed, and the roster if one is configured.
    """
    if file_by_file and with_endings:
        raise ValueError("endings are judged over the whole feed, not file by file")
    rules, feed = workspace.rules, feed or workspace.caregiver_feed()
    table = workspace.table(CAREGIVER)
    history = history_in(workspace.table(HISTORY))

    history.catch_up(table)
    rebuild = _starts_from_roster(table)
    backlog = _get_backlog(workspace, feed)
    _log.info(
        "%s from %d files", "rebuild" if rebuild else "update", backlog.file_count
    )
    if not rebuild and backlog.file_count == 0:
        return table.read()

    filter_records = (
        caregivers.primary_records if with_endings else caregivers.eligible_records
    )
    with ScratchFolder(workspace.spark, JOB) as scratch:

        def parse_feed() -> tuple[DataFrame, Run]:
            return take(
                filter_records(feed.read(backlog), rules), backlog, rules, scratch
            )

        def prepare_table() -> DataFrame:
            owners = edipi_owners(workspace)
            if not table.exists():
                load_roster(workspace, owners)
            return owners

        (records, this_run), owners = run_concurrently(
            workspace.spark, [parse_feed, prepare_table]
        )
        if with_endings:
            cases = scratch.save(
                found_in(
                    _read_primary_records(workspace, feed, backlog), records, ["icn"]
                )
            )
            updates = caregivers.updates(
                caregivers.get_effective_records(cases, rules), owners
            )
        elif file_by_file:
            updates = caregivers.build_updates_by_file(records, owners, feed.listing())
        else:
            updates = caregivers.updates(records.filter("newest"), owners)

        batch_column = "landed" if file_by_file else None
        merge = merge_by_edipi(table.read(), updates, rules, scratch, batch_column)
        history.commit_run(table, this_run, merge.rows, merge.conflicts)
    return table.read()


def merge_if_newer(workspace: Workspace, feed: DataFrame | None = None) -> DataFrame:
    """Upsert the whole feed, or the given rows, without overwriting newer records.

    The merge is idempotent, so it needs no watermark. Returns the table with the ``outcome`` of
    each row.
    """
    feed = workspace.caregiver_feed().read() if feed is None else feed
    table = workspace.table(CAREGIVER)
    records = caregivers.eligible_records(feed, workspace.rules)
    with ScratchFolder(workspace.spark, JOB) as scratch:
        updates = scratch.save(
            caregivers.build_deduplicated_updates(records, edipi_owners(workspace))
        )
        merged = upsert_if_newer(table.read(), updates, KEY, EVENT_TIME_COLUMN)
        return table.overwrite(merged, remarks=["outcome"])


def release_quarantine(workspace: Workspace) -> DataFrame:
    """Resolve each quarantined EDIPI by `caregivers.PRECEDENCE_COLUMNS` and clear the quarantine.

    The selected update overwrites only older rows, since later runs may have written newer data.
    All quarantined rows are retained in the `RELEASED` part. Returns the table.
    """
    table = workspace.table(CAREGIVER)
    quarantined = table.read(QUARANTINE, or_empty=CAREGIVER_TABLE)
    merged = upsert_if_newer(
        table.read(),
        caregivers.deduplicate_by_edipi(quarantined),
        KEY,
        EVENT_TIME_COLUMN,
    )
    table.commit(
        replace={
            ROWS: merged.drop("outcome"),
            QUARANTINE: quarantined.filter(lit(False)),
        },
        append={RELEASED: quarantined},
    )
    return table.read()


def _read_primary_records(
    workspace: Workspace, feed: CaregiverFolder, backlog: Backlog
) -> DataFrame:
    """Read primary caregiver records from the roster and all files up to the backlog's end."""
    rules = workspace.rules
    records = caregivers.primary_records(
        feed.read(replace(backlog, after_ms=None)), rules
    )
    if "caregiver_roster" not in workspace.config.inputs:
        return records
    roster = caregivers.normalize_roster(workspace.caregiver_roster(), rules).filter(
        is_primary(rules)
    )
    return records.unionByName(roster, allowMissingColumns=True)


def _starts_from_roster(table: StoredTable) -> bool:
    """Check whether the table is missing or has had no merges since `load_roster`."""
    return not table.exists() or (JOB, None) in table.notes().items()


def _get_backlog(workspace: Workspace, feed: CaregiverFolder) -> Backlog:
    start_ms = workspace.rules.caregiver_start_ms
    if _starts_from_roster(workspace.table(CAREGIVER)):
        return feed.backlog(start_ms)
    return feed.backlog(history_in(workspace.table(HISTORY)).watermark(start_ms))
