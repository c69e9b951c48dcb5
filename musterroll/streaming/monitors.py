"""Streaming monitors for the association log: per-site activity and alerts on flagged persons.

Both are streaming aggregations without a watermark, because rows must be counted no matter how
late they arrive. Both write to `keyed` tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from musterroll.functions.records import (
    DELETE,
    INSERT,
    UPDATE,
    is_active_pow_link,
    is_true,
)
from musterroll.jobs.workspace import DISABILITY, Workspace
from musterroll.operators.joins import missing_from
from musterroll.sources.scratch import ScratchFolder
from musterroll.streaming import keyed, runner
from musterroll.streaming.runner import Change, Pace

SITE_ACTIVITY = "site_activity"
POW_ALERTS = "pow_alerts"


def count_site_activity(workspace: Workspace, trigger: Pace = Pace()) -> StreamingQuery:
    """Maintain insert, update and delete counts per site and load date."""
    table = workspace.table(SITE_ACTIVITY)
    operation = col("op_code")
    activity_df = (
        runner.read_association_stream(workspace, trigger)
        .dropna(subset="ingested_at")
        .groupBy("site_sid", col("ingested_at").cast("date").alias("load_date"))
        .agg(
            count_if(operation == INSERT).alias("insert_rows"),
            count_if(operation == UPDATE).alias("update_rows"),
            count_if(operation == DELETE).alias("delete_rows"),
            count_if(~is_true(operation.isin(INSERT, UPDATE, DELETE))).alias(
                "other_rows"
            ),
            F.max("modified_at").alias("last_modified"),
        )
    )

    def process_batch(batch_df: DataFrame, scratch: ScratchFolder) -> Change:
        return keyed.upsert(table, batch_df, ["site_sid", "load_date"])

    return runner.start(activity_df, table, process_batch, trigger)


def raise_pow_alerts(workspace: Workspace, trigger: Pace = Pace()) -> StreamingQuery:
    """Maintain one alert per POW-flagged person who is missing from the disability table.

    An alert is written in the batch that first flags the person, and is never deleted.
    """
    table = workspace.table(POW_ALERTS)
    disability_table = workspace.table(DISABILITY)
    flagged_df = (
        runner.read_association_stream(workspace, trigger)
        .filter(is_active_pow_link() & col("icn").isNotNull())
        .groupBy("icn")
        .agg(
            F.min("ingested_at").alias("first_seen_at"),
            F.max("ingested_at").alias("last_seen_at"),
            count("*").alias("trigger_rows"),
        )
    )

    def process_batch(batch_df: DataFrame, scratch: ScratchFolder) -> Change:
        alerts_df = missing_from(
            scratch.save(batch_df), disability_table.read(), ["icn"]
        )
        return keyed.upsert(table, alerts_df, ["icn"])

    return runner.start(flagged_df, table, process_batch, trigger)
