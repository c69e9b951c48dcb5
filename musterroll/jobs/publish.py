"""Publish the three tables and the partner's extracts as plain folders, with control totals."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit

from musterroll.jobs.extract import get_changed_rows
from musterroll.jobs.workspace import CAREGIVER, DISABILITY, IDENTITY, Workspace
from musterroll.schemas import EVENT_TIME_COLUMN, TIME
from musterroll.session import run_concurrently
from musterroll.sources.publication import publish_rows

# Maps each full-table output to its source table.
TABLES = {"identity": IDENTITY, "caregiver": CAREGIVER, "disability": DISABILITY}

MANIFEST = "manifest"


def run(workspace: Workspace) -> DataFrame:
    """Publish all five outputs, then a manifest of their control totals. Returns the manifest.

    Consumers can verify that a publication is complete by reconciling the output folders against
    the manifest. Rerun the job if it is interrupted.
    """
    outputs = {
        name: workspace.table(table_name).read() for name, table_name in TABLES.items()
    }
    outputs |= get_changed_rows(workspace)
    get_output = workspace.config.output
    publish_tasks = (
        partial(publish_rows, df, get_output(name)) for name, df in outputs.items()
    )
    totals = map(
        _control_totals, outputs, run_concurrently(workspace.spark, publish_tasks)
    )
    return publish_rows(reduce(DataFrame.union, totals), get_output(MANIFEST))


def _control_totals(name: str, rows: DataFrame) -> DataFrame:
    event_time = (
        col(EVENT_TIME_COLUMN)
        if EVENT_TIME_COLUMN in rows.columns
        else lit(None).cast(TIME)
    )
    return rows.agg(
        lit(name).alias("output_name"),
        count("*").alias("row_count"),
        count_if(isnull("edipi")).alias("keyless_rows"),
        count_distinct("edipi").alias("edipi_count"),
        count_distinct("icn").alias("person_count"),
        F.min(event_time).alias("first_event_at"),
        F.max(event_time).alias("last_event_at"),
    )
