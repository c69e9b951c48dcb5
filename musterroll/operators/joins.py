"""Skew-resistant joins.

Adaptive query execution splits a skewed join partition across tasks, but only if both inputs come
directly from a shuffle and no later step relies on the join's partitioning. The most common pattern
here, joining rows to an aggregate on the same key, does not qualify, so a hot key would end up in
a single task. `join_on` adds a hash of the key to the join condition: the result is the same, but
the join gets its own shuffles and can always be split. No broadcast hints are used; Spark
broadcasts a side only when its size is under the session's threshold.

Two aggregates on the same key are not skewed, so they use a plain join to avoid extra shuffles.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, explode, expr, lit, sequence, xxhash64

from musterroll.functions.times import interval_literal, time_bucket
from musterroll.operators.reuse import enable_shuffle_reuse


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join on columns that have the same name and type on both sides.

    The result has the columns of ``left``, then the non-key columns of ``right``. Null keys match
    each other only if ``null_safe``. Skewed partitions can be split on either side of an inner
    join, but only on the left for left joins, so those need a ``right`` with few rows per key.
    """
    for key in keys:
        types = [side.schema[key].dataType.simpleString() for side in (left, right)]
        if types[0] != types[1]:
            raise TypeError(
                f"join key '{key}' is {types[0]} on the left, {types[1]} on the right"
            )

    key_hash = xxhash64(*keys).alias("_route")
    right_aliases = {name: f"_right_{name}" for name in ("_route", *keys)}
    equality_op = "<=>" if null_safe else "="
    condition = expr(
        " AND ".join(
            f"`{name}` {equality_op} `{alias}`" for name, alias in right_aliases.items()
        )
    )
    right = right.select("*", key_hash).withColumnsRenamed(right_aliases)
    return (
        left.select("*", key_hash)
        .join(right, condition, how)
        .drop("_route", *right_aliases.values())
    )


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Left join ``lookup_df``, which must have at most one row per key."""
    return join_on(df, lookup_df, keys, "left", null_safe=null_safe)


def found_in(
    df: DataFrame, other: DataFrame, keys: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Return the rows whose key exists in ``other`` (a semi join)."""
    return join_on(
        df, other.select(*keys).distinct(), keys, "left_semi", null_safe=null_safe
    )


def missing_from(
    df: DataFrame, other: DataFrame, keys: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Return the rows whose key is not in ``other`` (an anti join, like SQL's ``NOT EXISTS``)."""
    return join_on(
        df, other.select(*keys).distinct(), keys, "left_anti", null_safe=null_safe
    )


def not_in(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Filter with SQL's ``NOT IN`` semantics: any null key in ``other`` excludes every row.

    Spark's own operator broadcasts ``other`` regardless of its size; this implementation does not.
    """
    total_count, non_null_count = other.agg(count("*"), count(key)).first()
    if total_count == 0:
        return df
    if non_null_count < total_count:
        return df.filter(lit(False))
    return missing_from(df.dropna(subset=key), other, [key])


def flag_key_exists(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's key exists in ``other``."""
    flags = other.select(*keys).distinct().withColumn(flag_col, lit(True))
    return lookup(df, flags, keys, null_safe=null_safe).fillna(False, flag_col)


def fan_out(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join two DataFrames when either side may be skewed.

    Runs as the union of an inner join and the unmatched rows, because only an inner join can
    split skewed partitions on its right side.
    """
    left = enable_shuffle_reuse(left)
    unmatched = missing_from(left, right, keys)
    return join_on(left, right, keys).unionByName(unmatched, allowMissingColumns=True)


def join_within_tolerance(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: Column,
    right_time: Column,
    tolerance: timedelta,
) -> DataFrame:
    """Join rows with the same key whose timestamps are at most ``tolerance`` apart.

    The join key includes a time bucket, so a hot key's rows are compared only with nearby rows.
    """
    start = left_time - interval_literal(tolerance)
    end = left_time + interval_literal(tolerance)
    width = max(2 * tolerance, timedelta(seconds=1))
    buckets = sequence(time_bucket(start, width), time_bucket(end, width))
    pairs = join_on(
        left.withColumn("_slice", explode(buckets)),
        right.withColumn("_slice", time_bucket(right_time, width)),
        [*keys, "_slice"],
    )
    return pairs.filter(right_time.between(start, end)).drop("_slice")
