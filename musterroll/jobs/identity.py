"""Identity job that syncs the table of persons and their identifiers with the association log."""

import logging

from pyspark.sql import DataFrame

from musterroll.config import Rules
from musterroll.jobs.history import Run, RunHistory
from musterroll.jobs.summaries import read_full_log
from musterroll.jobs.workspace import IDENTITY, Workspace
from musterroll.plans import identity, links
from musterroll.sources.landing import Backlog
from musterroll.sources.scratch import ScratchFolder
from musterroll.sources.stored_table import StoredTable

JOB = "identity"
HISTORY = "identity_run_history"

_log = logging.getLogger(__name__)


def history_in(table: StoredTable) -> RunHistory:
    """Return the job's run history, which has one record per day."""
    return RunHistory(table, JOB, key="run_date")


def build_run_record(backlog: Backlog, rules: Rules) -> Run:
    """Build the history record for a run that processes ``backlog``."""
    return Run(JOB, rules.run_date, backlog.until_ms, backlog.file_count)


def check_inputs(workspace: Workspace) -> None:
    """Raise if the log or institutions input is missing a column, or two sites share a code."""
    workspace.associations().read()
    identity.resolve_identifier_sites(workspace.institutions(), workspace.rules)


def run(
    workspace: Workspace, *, with_deletes: bool = False, rebuild: bool = False
) -> DataFrame:
    """Build the table if it is missing, otherwise apply newly landed files. Returns the table.

    The default incremental update reads only the new files. It is cheap, but it never clears an
    identifier and cannot detect conflicts with older links.

    Args:
        with_deletes: Read the full log and recompute every person affected by the new files,
            producing the same rows for them as a full rebuild.
        rebuild: Force a full rebuild even if the table exists.
    """
    rules = workspace.rules
    folder = workspace.associations()
    table = workspace.table(IDENTITY)
    history = history_in(workspace.table(HISTORY))
    sites = identity.resolve_identifier_sites(workspace.institutions(), rules)

    history.catch_up(table)
    rebuild = rebuild or not table.exists()
    backlog = folder.backlog(None if rebuild else history.watermark())
    _log.info(
        "%s from %d files", "rebuild" if rebuild else "update", backlog.file_count
    )
    if not rebuild and backlog.file_count == 0:
        return table.read()

    def read_all_rows() -> DataFrame:
        return links.filter_identity_sites(read_full_log(workspace), rules)

    def read_new_rows() -> DataFrame:
        return links.filter_identity_sites(folder.read(backlog), rules)

    with ScratchFolder(workspace.spark, JOB) as scratch:
        if rebuild:
            df = identity.build_identity_table(
                links.current_links(read_all_rows()), sites
            )
        elif with_deletes:
            states_df = scratch.save(links.link_states(read_all_rows()))
            df = identity.refresh_persons(
                table.read(), states_df, read_new_rows(), sites, scratch
            )
        else:
            links_df = scratch.save(
                links.filter_unambiguous(links.current_links(read_new_rows()))
            )
            df = identity.merge_identifiers(table.read(), links_df, sites)
        history.commit_run(table, build_run_record(backlog, rules), df)
    return table.read()
