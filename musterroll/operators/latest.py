"""Operators that select the latest or new rows. Null keys form one group; null values rank lowest.

All use aggregations instead of window ranking, so a hot key is reduced on the map side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, struct

from musterroll.operators.joins import join_on


def deduplicate_with_count(df: DataFrame, count_col: str) -> DataFrame:
    """Deduplicate rows, adding each row's number of occurrences as ``count_col``."""
    return df.groupBy(*df.columns).agg(count("*").alias(count_col))


def latest(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the rows with the maximum ``order_col`` per key, keeping ties and duplicates."""
    max_per_key = df.groupBy(*keys).agg(F.max(order_col).alias(order_col))
    return join_on(df, max_per_key, [*keys, order_col], "left_semi", null_safe=True)


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the ``order_cols`` of each key's maximum row, comparing them lexicographically.

    ``extra_aggs`` are additional aggregates over all rows of the key.
    """
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_cols)).alias("_row"), *extra_aggs
    )
    return max_rows.select(
        *("_row.*" if name == "_row" else name for name in max_rows.columns)
    )


def get_latest_without_ties(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return each key's row with the maximum ``order_col``, unless rows (even duplicates) tie.

    Two aggregates break ties in opposite directions. They pick the same row only if there is
    no tie, so ties are detected in one shuffle. The tie-breaker ids only have to be unique, so a
    retried task that assigns different ids gives the same result.
    """
    value_cols = [name for name in df.columns if name not in (*keys, order_col)]
    candidates = (
        df.withColumn("_id", monotonically_increasing_id())
        .groupBy(*keys)
        .agg(
            F.max(struct(order_col, "_id", *value_cols)).alias("_last"),
            F.max(struct(order_col, (-col("_id")).alias("_id"))).alias("_first"),
        )
    )
    unique_latest = candidates.filter(col("_last._id") == -col("_first._id"))
    return unique_latest.select(
        *(name if name in keys else f"_last.{name}" for name in df.columns)
    )


def get_latest_ties(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return rows tied for their key's maximum ``order_col``, which `get_latest_without_ties` drops."""
    counts = deduplicate_with_count(df.select(*keys, order_col), "_rows")
    tied_keys = get_max_row_per_key(counts, keys, [order_col, "_rows"]).filter(
        col("_rows") > 1
    )
    return join_on(df, tied_keys, [*keys, order_col], "left_semi", null_safe=True)


def get_new_rows(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows not in ``existing`` (null-safe), using one balanced shuffle."""
    combined = df.unionByName(
        existing.withColumn("_seen", lit(True)), allowMissingColumns=True
    )
    match_counts = combined.groupBy(*df.columns).agg(count("_seen").alias("_seen"))
    return match_counts.filter(col("_seen") == 0).drop("_seen")
