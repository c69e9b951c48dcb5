"""Operators that process each key's rows in time order, without sending a whole key to one task.

Each key's timeline is partitioned into time buckets. Buckets are processed independently, and only
a summary of one or two rows per bucket is combined across the key. Inputs have one row per key and
timestamp, so duplicates cannot skew a bucket. Null keys are treated as equal.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from musterroll.functions.times import time_bucket
from musterroll.operators.joins import lookup
from musterroll.operators.latest import deduplicate_with_count
from musterroll.operators.reuse import enable_shuffle_reuse

# Narrower buckets distribute a hot key's rows more evenly, but produce more summary rows.
TIME_BUCKET_WIDTH = timedelta(hours=1)


def compute_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    agg_func: Callable[[str], Column],
    *,
    newest_first: bool = False,
    width: timedelta = TIME_BUCKET_WIDTH,
) -> DataFrame:
    """Replace ``value_col`` with its running aggregate per key. Null timestamps are earliest.

    ``agg_func`` must be able to combine its own partial results, like ``sum`` or ``max``.
    The aggregate of all preceding buckets is carried into each bucket as an extra first row.
    """
    direction = desc if newest_first else asc
    bucketed = enable_shuffle_reuse(df).withColumn(
        "_slice", time_bucket(col(time_col), width)
    )
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy(direction("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        bucketed.groupBy(*keys, "_slice")
        .agg(agg_func(value_col).alias(value_col))
        .withColumns(
            {
                value_col: agg_func(value_col).over(preceding_buckets),
                "_carried": lit(True),
            }
        )
        .filter(col(value_col).isNotNull())
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(desc("_carried"), direction(time_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed.unionByName(carryover, allowMissingColumns=True)
        .withColumn(value_col, agg_func(value_col).over(running_window))
        .filter(col("_carried").isNull())
        .select(*df.columns)
    )


def rank_by_recency(
    df: DataFrame, keys: Sequence[str], time_col: str, rank_col: str
) -> DataFrame:
    """Add SQL's ``RANK`` by descending ``time_col``: 1 plus the number of newer rows for the key.

    ``df`` may repeat a key and timestamp. Only the ranks above 1, usually few, are joined back.
    """
    counts = deduplicate_with_count(df.select(*keys, time_col), "_tied").withColumn(
        "_seen", col("_tied")
    )
    rank = (col("_seen") - col("_tied") + 1).cast("int")
    non_latest_ranks = (
        compute_running_aggregate(
            counts, keys, time_col, "_seen", F.sum, newest_first=True
        )
        .select(*keys, time_col, rank.alias(rank_col))
        .filter(col(rank_col) > 1)
    )
    return lookup(df, non_latest_ranks, [*keys, time_col], null_safe=True).fillna(
        1, rank_col
    )


def as_of(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    probe_time_col: str,
    fact_time_col: str,
) -> DataFrame:
    """As-of join each distinct key and ``probe_time_col`` to the latest fact at or before that time.

    Ties on timestamp go to the fact with the greatest values in its remaining columns. The fact
    columns are null where there is no match.
    """
    value_cols = [name for name in facts.columns if name not in (*keys, fact_time_col)]
    fact_events = facts.select(
        *keys,
        col(fact_time_col).alias(probe_time_col),
        struct(fact_time_col, *value_cols).alias("_fact"),
    )
    timeline = (
        probes.select(*keys, probe_time_col, lit(True).alias("_asked"))
        .unionByName(fact_events, allowMissingColumns=True)
        .groupBy(*keys, probe_time_col)
        .agg(F.max("_asked").alias("_asked"), F.max("_fact").alias("_fact"))
    )
    forward_filled = compute_running_aggregate(
        timeline, keys, probe_time_col, "_fact", F.max
    )
    return forward_filled.filter("_asked").select(*keys, probe_time_col, "_fact.*")


def compute_state_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_col: str,
    width: timedelta = TIME_BUCKET_WIDTH,
) -> DataFrame:
    """Run-length encode each key's states in time order. Timestamps and states must not be null.

    Returns the keys and ``state_col`` with ``run_start``, ``run_end`` (the start of the next run,
    null for the last), ``next_state`` and ``run_length`` (the number of rows).
    """
    partial_runs = _compute_runs_within_buckets(df, keys, time_col, state_col, width)
    # A run in the interior of its bucket is already complete, so it gets its own window partition.
    is_complete = ~col("_opens_slice") & col("run_end").isNotNull()
    partial_runs = partial_runs.withColumn(
        "_apart", when(is_complete, col("run_start"))
    )
    return _merge_runs_across_buckets(partial_runs, [*keys, "_apart"], state_col).drop(
        "_apart"
    )


def _compute_runs_within_buckets(
    df: DataFrame, keys: Sequence[str], time_col: str, state_col: str, width: timedelta
) -> DataFrame:
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = (
        df.withColumn("_slice", time_bucket(col(time_col), width))
        .select(
            "*",
            row_number().over(bucket_window).alias("_position"),
            count("*").over(full_bucket_window).alias("_points"),
            lag(state_col).over(bucket_window).alias("_before"),
        )
        .filter(~col(state_col).eqNullSafe(col("_before")))
    )
    next_position = coalesce(lead("_position").over(bucket_window), col("_points") + 1)
    return run_starts.select(
        *keys,
        state_col,
        col(time_col).alias("run_start"),
        lead(time_col).over(bucket_window).alias("run_end"),
        lead(state_col).over(bucket_window).alias("next_state"),
        (next_position - col("_position")).alias("run_length"),
        (col("_position") == 1).alias("_opens_slice"),
    )


def _merge_runs_across_buckets(
    partial_runs: DataFrame, keys: Sequence[str], state_col: str
) -> DataFrame:
    """Close each bucket's last run, and merge it with the next run if the state is unchanged."""
    run_window = Window.partitionBy(*keys).orderBy("run_start")
    is_continuation = col("_opens_slice") & col(state_col).eqNullSafe(
        lag(state_col).over(run_window)
    )
    closed_runs = partial_runs.withColumns(
        {
            "run_end": coalesce("run_end", lead("run_start").over(run_window)),
            "next_state": coalesce("next_state", lead(state_col).over(run_window)),
            "_starts_run": ~is_continuation,
        }
    )
    return (
        closed_runs.withColumn("_run", count_if("_starts_run").over(run_window))
        .groupBy(*keys, "_run", state_col)
        .agg(
            F.min("run_start").alias("run_start"),
            max_by("run_end", "run_start").alias("run_end"),
            max_by("next_state", "run_start").alias("next_state"),
            F.sum("run_length").alias("run_length"),
        )
        .drop("_run")
    )
