"""Run the five main jobs in dependency order.

The disability job depends on the identity table. The caregiver job is independent of both, so it
runs concurrently. The gap check and the extract run last, after all three tables are written.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from musterroll.jobs import caregiver, disability, extract, gap_check, identity
from musterroll.jobs.workspace import CAREGIVER, DISABILITY, IDENTITY, Workspace
from musterroll.plans.eligibility import parse_since
from musterroll.session import run_concurrently


def run(workspace: Workspace) -> DataFrame:
    """Run every job and return the row count and distinct person count of each output.

    Settings and inputs are validated first, so that bad input fails the run before any write.
    """
    parse_since(workspace.rules.extract_since)
    checks = (job.check_inputs for job in (identity, caregiver, disability))
    run_concurrently(workspace.spark, (partial(check, workspace) for check in checks))

    branches = (_run_identity_then_disability, caregiver.run)
    run_concurrently(
        workspace.spark, (partial(branch, workspace) for branch in branches)
    )

    summaries = [
        _summarise_output("identity", workspace.table(IDENTITY).read()),
        _summarise_output("caregiver", workspace.table(CAREGIVER).read()),
        _summarise_output("disability", workspace.table(DISABILITY).read()),
        gap_check.run(workspace).select(
            lit("pow_gap"), "missing_rows", "missing_persons"
        ),
        _summarise_output("extract", extract.run(workspace)),
    ]
    return reduce(DataFrame.union, summaries)


def _run_identity_then_disability(workspace: Workspace) -> None:
    identity.run(workspace)
    disability.run(workspace)


def _summarise_output(name: str, df: DataFrame) -> DataFrame:
    return df.agg(
        lit(name).alias("output_name"),
        count("*").alias("row_count"),
        count_distinct("icn").alias("person_count"),
    )
