"""Reports on delivered files: pending files, late-arriving data and volume anomalies.

Rows are aggregated per file first, so each window partition holds at most one row per file.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from musterroll.functions.times import seconds_between
from musterroll.operators.conform import require_columns
from musterroll.operators.joins import join_on, lookup
from musterroll.operators.latest import deduplicate_with_count
from musterroll.plans.links import LINK_KEY

LANDING_ORDER = ("modification_time", "file_path")

LATE_AFTER_SECONDS = 24 * 3600


def with_row_counts(files: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``row_count`` to each listed file, using 0 for empty files."""
    counts = deduplicate_with_count(records.select("file_path"), "row_count")
    return files.join(counts, "file_path", "left").fillna(0, "row_count")


def with_read_order(pending_files: DataFrame) -> DataFrame:
    """Number the pending files of each ``job`` in landing order. Requires ``row_count``."""
    read_order = row_number().over(Window.partitionBy("job").orderBy(*LANDING_ORDER))
    return pending_files.select(
        "job",
        "file_path",
        "modification_time",
        "watermark_ms",
        read_order.alias("read_order"),
        "row_count",
    )


def detect_volume_anomalies(
    files: DataFrame, lookback: int = 14, low_ratio: int = 3, high_ratio: int = 2
) -> DataFrame:
    """Compare each file's row count to the median of its folder's previous ``lookback`` files.

    A file is 'low' if the median exceeds ``low_ratio`` times its row count, and 'high' if its
    row count exceeds ``high_ratio`` times the median.
    """
    lookback_window = (
        Window.partitionBy("folder").orderBy(*LANDING_ORDER).rowsBetween(-lookback, -1)
    )
    median = percentile("row_count", 0.5).over(lookback_window)
    row_count = col("row_count")
    baseline = col("baseline")
    verdict = (
        when(baseline.isNull(), "unknown")
        .when(row_count * low_ratio < baseline, "low")
        .when(row_count > baseline * high_ratio, "high")
        .otherwise("ok")
    )
    return files.select(
        "file_path",
        "folder",
        row_count,
        when(count("*").over(lookback_window) == lookback, median).alias("baseline"),
    ).withColumn("verdict", verdict)


def late_rows(association_log: DataFrame, files: DataFrame) -> DataFrame:
    """Count the late, stale and re-sent rows in each association file.

    A row is stale if an earlier file had a newer version of its link, and re-sent if the latest
    earlier version has the same timestamp. An incremental run detects neither case and treats the
    row as the latest.
    """
    modified_at = col("modified_at")
    file_records = join_on(association_log, files, ["file_path"])
    join_keys = [*LINK_KEY, "modification_time"]
    earlier_files_window = (
        Window.partitionBy(*LINK_KEY)
        .orderBy("modification_time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    out_of_order_links = (
        file_records.groupBy(*join_keys)
        .agg(F.min(modified_at).alias("oldest"), F.max(modified_at).alias("newest"))
        .withColumn("earlier", F.max("newest").over(earlier_files_window))
        .filter(col("oldest") <= col("earlier"))
    )
    conditions: dict[str, Column] = {
        "row_count": lit(True),
        "stale_rows": modified_at < col("earlier"),
        "resent_rows": modified_at == col("earlier"),
        "late_rows": seconds_between(modified_at, col("ingested_at"))
        > LATE_AFTER_SECONDS,
    }
    counts = (
        lookup(file_records, out_of_order_links, join_keys, null_safe=True)
        .groupBy("file_path")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    return files.select("file_path").join(counts, "file_path", "left").fillna(0)


def profile_fields(df: DataFrame, declared_schema: StructType) -> DataFrame:
    """Return the inferred type and non-null count of each declared field.

    A date field that is inferred as a string contains values that the jobs read as null.
    """
    require_columns(df.columns, declared_schema.names, "the delivery")
    inferred_types = {name.lower(): dtype for name, dtype in df.dtypes}
    profiles = (
        struct(
            lit(field.name).alias("field_name"),
            lit(field.dataType.simpleString()).alias("declared_type"),
            lit(inferred_types[field.name.lower()]).alias("inferred_type"),
            count(f"`{field.name}`").alias("filled_count"),
            count("*").alias("row_count"),
        )
        for field in declared_schema
    )
    return df.agg(array(*profiles).alias("fields")).select(inline("fields"))
