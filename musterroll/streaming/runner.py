"""Shared streaming utilities: file sources and an exactly-once sink backed by a stored table."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from musterroll import schemas
from musterroll.jobs.workspace import Workspace
from musterroll.sources import files
from musterroll.sources.scratch import ScratchFolder
from musterroll.sources.stored_table import Parts, StoredTable

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Held during query startup, which temporarily changes the shared session's configuration.
_start_lock = Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger interval and batch size limit for a file stream.

    Attributes:
        every: Interval at which to poll for new files, such as '5 minutes'. If unset, the stream
            processes all available files and stops.
        files_per_batch: Maximum number of files per micro-batch.
    """

    every: str | None = None
    files_per_batch: int | None = None


@dataclass(frozen=True)
class Change:
    """The table updates produced by one micro-batch; see `StoredTable.commit`."""

    replace: Parts = field(default_factory=dict)
    append: Parts = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)


def read_association_stream(
    workspace: Workspace, trigger: Pace, *extra_columns: Column
) -> DataFrame:
    """Stream the association log's Parquet files, selecting ``extra_columns`` from the scan too."""
    spark = workspace.spark
    source = workspace.config.source("site_associations")
    files.validate_columns(
        files.create_recursive_reader(spark).format("parquet"),
        source,
        schemas.ASSOCIATION,
    )
    reader = _create_stream_reader(
        spark, files.to_source_schema(schemas.ASSOCIATION, source), trigger
    )
    raw_df = reader.parquet(source.path)
    return files.conform_to_schema(raw_df, schemas.ASSOCIATION, source, *extra_columns)


def read_caregiver_file_stream(workspace: Workspace, trigger: Pace) -> DataFrame:
    """Stream new ``feed_file`` paths, so that a batch can parse each file using its own header."""
    feed = workspace.caregiver_feed()
    listing_df = (
        files.create_recursive_reader(workspace.spark)
        .format("binaryFile")
        .load(feed.source.path)
    )
    file_stream = _create_stream_reader(
        workspace.spark, listing_df.schema, trigger
    ).format("binaryFile")
    file_stream = file_stream.load(feed.source.path).select(
        feed.own_path().alias("file_path")
    )
    return file_stream.filter(feed.is_data()).toDF("feed_file")


def collect_feed_file_paths(batch_df: DataFrame) -> list[str]:
    """Collect the file paths in a micro-batch of `read_caregiver_file_stream`.

    Collecting to the driver is safe because Spark's file source log already holds as many paths.
    """
    return [row.feed_file for row in batch_df.select("feed_file").dropna().collect()]


def read_monthly_stream(workspace: Workspace, trigger: Pace) -> DataFrame:
    """Stream the monthly files as raw string columns, adding each file's ``file_date``."""
    source = workspace.config.source("disability_monthly")
    reader = _create_stream_reader(
        workspace.spark, schemas.to_string_schema(schemas.MONTHLY_FILE), trigger
    )
    raw_df = reader.options(**files.csv_options(source)).csv(source.path)
    file_date = files.file_month(source, workspace.rules.monthly_file_date)
    return raw_df.withColumn("file_date", file_date)


def _create_stream_reader(
    spark: SparkSession, schema: StructType, trigger: Pace
) -> DataStreamReader:
    # By default Spark skips most subfolders, and files over a week older than the newest one seen.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    return reader


def start(
    stream_df: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, ScratchFolder], Change | None],
    trigger: Pace,
) -> StreamingQuery:
    """Start an update-mode query that commits each ``process_batch`` result to ``table``.

    The batch ID is committed with the change, which makes writes idempotent when Spark replays a
    batch after a restart. The checkpoint is stored in the table's folder so that the two stay in
    sync.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.notes().get("batch", -1):
            # Already committed, but Spark must still evaluate the batch to advance its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with ScratchFolder(table.spark, "batch") as scratch:
            if change := process_batch(batch_df, scratch):
                metadata = {**change.notes, "batch": batch_id}
                table.commit(
                    replace=change.replace, append=change.append, notes=metadata
                )

    trigger_options = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger_options)
    )
    with _start_lock, _apply_default_settings(
        table.spark, _get_state_store_settings(trigger)
    ):
        return writer.start(checkpointLocation=f"{table.path}/_stream")


def _get_state_store_settings(trigger: Pace) -> dict[str, str]:
    """Return RocksDB settings that keep state on disk, so that it can exceed executor memory.

    Long-running streams use changelog checkpointing. ``availableNow`` streams checkpoint state
    snapshots instead, since they would otherwise have to replay the changelog on every start.
    """
    return {
        f"{_STATE_STORE}.providerClass": _ROCKSDB,
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": (
            "true" if trigger.every else "false"
        ),
        f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    }


@contextmanager
def _apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys; a query retains its startup settings."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
