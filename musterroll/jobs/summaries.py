"""Materialized summaries of the association log that let jobs avoid a full scan.

Each summary is mergeable, so it is refreshed incrementally from newly landed files. Data that has
been ingested stays in the summary even if its source file is later deleted.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from musterroll.jobs.workspace import Workspace
from musterroll.plans import edipi, estimates, links
from musterroll.sources.stored_table import ROWS

COMPACTED_LOG = "compacted_associations"
EDIPI_OWNERS = "edipi_owners"
PERSON_SKETCHES = "person_sketches"

# Metadata key for the timestamp of the latest file included in a summary.
_WATERMARK = "watermark_ms"

Step = Callable[[DataFrame], DataFrame]


def compact_log(workspace: Workspace) -> DataFrame:
    """Write each link's latest versions without modifying the landed files. Returns the table."""
    return _refresh_summary(workspace, COMPACTED_LOG, combine=links.compacted)


def read_full_log(workspace: Workspace) -> DataFrame:
    """Read all rows that determine link state: the compacted log, if any, plus newer files."""
    table = workspace.table(COMPACTED_LOG)
    folder = workspace.associations()
    if not table.exists():
        return folder.read()
    uncompacted_df = folder.read(folder.backlog(table.notes()[_WATERMARK]))
    return table.read().unionByName(uncompacted_df, allowMissingColumns=True)


def edipi_owners(workspace: Workspace) -> DataFrame:
    """Refresh and return the EDIPI lookup table."""
    get_reports = partial(edipi.reports, rules=workspace.rules)
    return _refresh_summary(
        workspace, EDIPI_OWNERS, prepare=get_reports, combine=edipi.newest_reports
    )


def sketch_persons(workspace: Workspace) -> DataFrame:
    """Refresh the person sketches for each site and month, and return the estimated counts."""
    prepare = estimates.person_sketches
    combine = estimates.combined_sketches
    sketches_df = _refresh_summary(
        workspace, PERSON_SKETCHES, prepare=prepare, combine=combine
    )
    return estimates.estimate_persons_per_site(sketches_df)


def _refresh_summary(
    workspace: Workspace,
    table_name: str,
    *,
    combine: Step,
    prepare: Step = lambda df: df
) -> DataFrame:
    """Apply ``prepare`` to new files, merge them in with ``combine``, and return the summary."""
    table = workspace.table(table_name)
    folder = workspace.associations()
    backlog = folder.backlog(table.notes().get(_WATERMARK))
    if not table.exists():
        df = prepare(folder.read_all(backlog))
    elif backlog.file_count:
        df = table.read().unionByName(
            prepare(folder.read(backlog)), allowMissingColumns=True
        )
    else:
        return table.read()
    table.commit(replace={ROWS: combine(df)}, notes={_WATERMARK: backlog.until_ms})
    return table.read()
