"""Approximate monitoring metrics for the association log, computed from bounded-size sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    call_function,
    col,
    collect_set,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    trunc,
)

from musterroll.functions.times import seconds_between

# 2**14 HyperLogLog (HLL) buckets give distinct counts a standard error of 0.8%.
_SKETCH_LOG_BUCKETS = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# Top-k counters per column. The count error is at most 3.5 / 16384 of the rows, about 0.02%.
_TRACKED_VALUES = 16_384

# Per-task sketches are first merged into this many groups, so no single task reads them all.
_SKETCH_GROUPS = 512


def person_sketches(log: DataFrame) -> DataFrame:
    """Compute the row count and an HLL sketch of distinct persons per site and load month."""
    load_month = trunc(col("ingested_at").cast("date"), "month").alias("load_month")
    return (
        log.dropna(subset=["icn", "site_sid", "ingested_at"])
        .groupBy("site_sid", load_month)
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("icn", _SKETCH_LOG_BUCKETS).alias("persons"),
        )
    )


def combined_sketches(sketches: DataFrame) -> DataFrame:
    """Merge partial `person_sketches` results into one sketch per site and load month."""
    return sketches.groupBy("site_sid", "load_month").agg(
        F.sum("row_count").alias("row_count"), hll_union_agg("persons").alias("persons")
    )


def estimate_persons_per_site(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct persons from one sketch per site and month."""
    cumulative = hll_union_agg("persons").over(
        Window.partitionBy("site_sid").orderBy("load_month")
    )
    return sketches.select(
        "site_sid",
        "load_month",
        "row_count",
        hll_sketch_estimate("persons").alias("month_persons"),
        hll_sketch_estimate(cumulative).alias("persons_to_date"),
    )


def estimate_ingestion_lag(
    log: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles and the maximum of ingestion lag per site, in seconds."""
    lag = seconds_between(col("modified_at"), col("ingested_at")).cast("double")
    quantiles = percentile_approx(
        "lag", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        log.dropna(subset=["modified_at", "ingested_at"])
        .withColumn("lag", lag)
        .groupBy("site_sid")
        .agg(
            count("*").alias("row_count"),
            *(quantiles[i].alias(f"p{p}_lag") for i, p in enumerate(percentiles)),
            F.max("lag").alias("max_lag"),
        )
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_fraction: float = 0.0015
) -> DataFrame:
    """Find, in one pass, the values that occur in roughly ``min_fraction`` of the rows or more.

    Each task keeps a fixed-size top-k sketch per column, so input rows are never shuffled. At
    most ``1 / min_fraction`` values can reach the threshold, so k is sized to cover them all.
    """
    max_tracked = lit(_TRACKED_VALUES)
    k = lit(ceil(1 / min_fraction) + 1)

    def build_sketch(name: str) -> Column:
        values = col(name).cast("string")
        return call_function("approx_top_k_accumulate", values, max_tracked).alias(name)

    def estimate_top_k(name: str) -> Column:
        combined = call_function("approx_top_k_combine", col(name), max_tracked)
        return call_function("approx_top_k_estimate", combined, k).alias(name)

    return (
        df.withColumn("_group", spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("_group")
        .agg(count("*").alias("total_rows"), *map(build_sketch, columns))
        # Group by a constant: a global aggregate fails on tasks with no sketches to combine.
        .groupBy(lit("all"))
        .agg(F.sum("total_rows").alias("total_rows"), *map(estimate_top_k, columns))
        .unpivot("total_rows", list(columns), "key_name", "top")
        .select(
            "key_name", inline("top").alias("key_value", "estimated_rows"), "total_rows"
        )
        .dropna(subset="key_value")
        .filter(col("estimated_rows") >= min_fraction * col("total_rows"))
    )


def estimate_identifier_coverage(log: DataFrame, systems: Sequence[int]) -> DataFrame:
    """Compute, per site and system, the fraction of the site's persons also found in the system.

    Sketch intersection is too inaccurate for a small site against a large system. The exact
    fraction takes a single scan, which aggregates each person's rows into a set of sites.
    """
    person_sites = log.select("site_sid", "icn").dropna()
    sites_per_person = person_sites.groupBy("icn").agg(
        collect_set("site_sid").alias("sites")
    )

    def compute_coverage(system: int) -> Column:
        fraction = avg(array_contains("sites", system).cast("double"))
        system_sid = lit(system).cast("long").alias("system_sid")
        return struct(system_sid, fraction.alias("covered_share"))

    return (
        sites_per_person.withColumn("site_sid", explode("sites"))
        .groupBy("site_sid")
        .agg(array(*map(compute_coverage, systems)).alias("systems"))
        .select("site_sid", inline("systems"))
    )
