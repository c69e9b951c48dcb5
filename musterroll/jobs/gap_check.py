"""Quarterly check for former prisoners of war who are missing from the disability table."""

from pyspark.sql import DataFrame

from musterroll.jobs.summaries import read_full_log
from musterroll.jobs.workspace import DISABILITY, IDENTITY, Workspace
from musterroll.plans import pow_gap


def run(workspace: Workspace) -> DataFrame:
    """Return the single-row result of `pow_gap.count_gaps` without modifying any table."""
    return pow_gap.count_gaps(
        read_full_log(workspace),
        workspace.table(IDENTITY).read(),
        workspace.table(DISABILITY).read(),
    )
