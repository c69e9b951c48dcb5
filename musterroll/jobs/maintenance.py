"""Ad hoc maintenance jobs that repair the disability table or write the link history."""

from pyspark.sql import DataFrame

from musterroll.jobs.workspace import DISABILITY, IDENTITY, Workspace
from musterroll.operators.merge import diff_rows
from musterroll.plans import disability, links
from musterroll.sources.stored_table import ROWS

LINK_HISTORY = "link_history"

# The part of the disability table that archives rows removed by deduplication.
REMOVED = "removed"


def write_link_history(workspace: Workspace) -> DataFrame:
    """Write the validity intervals of each link and return the table."""
    intervals_df = links.build_validity_intervals(workspace.associations().read())
    return workspace.table(LINK_HISTORY).overwrite(intervals_df)


def repair_disability_keys(workspace: Workspace) -> DataFrame:
    """Backfill disability rows with newly known EDIPIs. Returns the rows with their ``outcome``."""
    table = workspace.table(DISABILITY)
    repaired_df = disability.repair_keys(table.read(), workspace.table(IDENTITY).read())
    return table.overwrite(repaired_df, remarks=["outcome"])


def deduplicate_disability(workspace: Workspace) -> DataFrame:
    """Keep one disability row per person and archive the duplicates in the same commit.

    The archive stores each distinct removed row with its ``removed_copies`` count. Returns the
    deduplicated rows, each with its ``removed_rows`` count.
    """
    table = workspace.table(DISABILITY)
    original_df = table.read()
    draft_with_counts = table.draft(disability.deduplicate(original_df))
    deduped_draft = draft_with_counts.without("removed_rows")
    removed_df = diff_rows(deduped_draft.rows, original_df, "removed_copies")
    table.commit(replace={ROWS: deduped_draft}, append={REMOVED: removed_df})
    return draft_with_counts.rows
