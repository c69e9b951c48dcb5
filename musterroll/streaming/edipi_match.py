"""A streaming job that joins caregiver records to EDIPI reports within a time tolerance."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from musterroll.functions.times import interval_literal, time_bucket
from musterroll.jobs.workspace import Workspace
from musterroll.operators.joins import join_within_tolerance
from musterroll.operators.latest import get_new_rows
from musterroll.plans import caregivers, edipi
from musterroll.schemas import INT, extend_schema
from musterroll.sources import storage
from musterroll.sources.scratch import ScratchFolder
from musterroll.sources.stored_table import ROWS
from musterroll.streaming import runner
from musterroll.streaming.runner import Change, Pace

EDIPI_MATCHES = "edipi_matches"

# Subfolder of `EDIPI_MATCHES` that stores all distinct records and reports, partitioned by week.
EVENTS = "_events"

_WEEK = timedelta(days=7)


def match_edipi_reports(
    workspace: Workspace,
    trigger: Pace = Pace(),
    tolerance: timedelta = timedelta(days=7),
) -> StreamingQuery:
    """Join primary caregiver records to reports within ``tolerance`` and append each match once.

    Either side may arrive arbitrarily late, so no watermark could evict the state of a
    stream-stream join, and such a join cannot split a skewed key. Instead, events from both streams
    are stored alongside the matches, and each batch reads only the week partitions near its events.
    """
    rules = workspace.rules
    table = workspace.table(EDIPI_MATCHES)
    events_path = f"{table.path}/{EVENTS}"
    event_time = col("time")
    max_gap = interval_literal(tolerance)
    reports_df = edipi.reports(
        runner.read_association_stream(workspace, trigger), rules
    )
    reports_df = reports_df.dropna().withColumnRenamed("ingested_at", "time")
    feed_files_df = runner.read_caregiver_file_stream(workspace, trigger)
    stream_df = reports_df.unionByName(feed_files_df, allowMissingColumns=True)

    def process_batch(batch_df: DataFrame, scratch: ScratchFolder) -> Change:
        batch_df = scratch.save(batch_df)
        committed_version = table.version()
        feed_df = workspace.caregiver_feed(scratch).read_files(
            runner.collect_feed_file_paths(batch_df)
        )
        primary_df = caregivers.primary_records(feed_df, rules)
        records_df = primary_df.select(
            "icn", col(caregivers.CREATED_DATE_COLUMN).alias("time")
        ).dropna()
        batch_reports_df = batch_df.drop("feed_file").dropna()
        week_range = struct(
            time_bucket(event_time - max_gap, _WEEK),
            time_bucket(event_time + max_gap, _WEEK),
        )
        incoming_df, metrics = scratch.save_measured(
            batch_reports_df.unionByName(records_df, allowMissingColumns=True),
            spans=collect_set(week_range),
        )
        weeks = {
            week for first, last in metrics["spans"] for week in range(first, last + 1)
        }
        stored_df = _read_stored_events(
            events_path, weeks, committed_version, incoming_df
        )

        new_df = scratch.save(get_new_rows(incoming_df, stored_df))
        versioned_df = new_df.withColumns(
            {
                "week": time_bucket(event_time, _WEEK),
                "version": lit(committed_version + 1),
            }
        )
        versioned_df.hint("rebalance", "week").write.partitionBy("week").mode(
            "append"
        ).parquet(events_path)
        new_record_matches_df = _join_records_to_reports(
            new_df, stored_df.union(new_df), tolerance
        )
        return Change(
            append={
                ROWS: new_record_matches_df.union(
                    _join_records_to_reports(stored_df, new_df, tolerance)
                )
            }
        )

    return runner.start(stream_df, table, process_batch, trigger)


def _read_stored_events(
    events_path: str, weeks: set[int], committed_version: int, template_df: DataFrame
) -> DataFrame:
    """Read the distinct committed events from the given week partitions.

    Deduplication is needed because a batch that failed before committing appends its events again.
    """
    spark = template_df.sparkSession
    partitions = {f"week={week}" for week in weeks}.intersection(
        storage.list_names(spark, events_path)
    )
    if not partitions:
        return template_df.filter(lit(False))
    reader = spark.read.schema(extend_schema(template_df.schema, version=INT))
    events_df = reader.parquet(
        *(f"{events_path}/{partition}" for partition in sorted(partitions))
    )
    return (
        events_df.filter(col("version") <= committed_version).drop("version").distinct()
    )


def _join_records_to_reports(
    record_events_df: DataFrame, report_events_df: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Join records (null EDIPI) in the first input to reports (non-null EDIPI) in the second."""
    event_time = col("time")
    is_record = isnull("edipi")
    return join_within_tolerance(
        record_events_df.filter(is_record).select(
            "icn", event_time.alias("created_date")
        ),
        report_events_df.filter(~is_record).select(
            "icn", "edipi", event_time.alias("ingested_at")
        ),
        ["icn"],
        col("created_date"),
        col("ingested_at"),
        tolerance,
    )
