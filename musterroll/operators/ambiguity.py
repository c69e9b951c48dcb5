"""Find and remove rows that violate a unique key."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, first, isnotnull, lit, struct, when

from musterroll.operators.reuse import enable_shuffle_reuse


def find_duplicates(
    df: DataFrame, keys: Sequence[str], count_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys, including null keys, with their row count and ``extra_aggs``."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias(count_col), *extra_aggs)
        .filter(col(count_col) > 1)
    )


def find_shared_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys. Keys containing a null are treated as unknown and excluded."""
    return find_duplicates(df.dropna(subset=keys), keys, "_rows").select(*keys)


def drop_ambiguous(df: DataFrame, *key_sets: Sequence[str]) -> DataFrame:
    """Drop every row that shares any of ``key_sets`` with another row.

    Each key set is checked against the full input, so dropping one row never makes another unique.
    Each check is a single aggregation with no join, over the union of all input keys and the rows
    that have passed so far.
    """
    df = enable_shuffle_reuse(df)
    row_struct = struct(*df.columns).alias("_row")
    flagged_input = df.withColumn("_counts", lit(True))
    combined = flagged_input.select("*", row_struct)
    for keys in key_sets:
        keys_not_null = reduce(and_, map(isnotnull, keys))
        unique_rows = (
            combined.filter(keys_not_null)
            .groupBy(*keys)
            .agg(
                when(count("_counts") == 1, first("_row", ignorenulls=True)).alias(
                    "_row"
                )
            )
        )
        valid_rows = unique_rows.select("_row").union(
            combined.filter(~keys_not_null).select("_row")
        )
        df = valid_rows.filter(isnotnull("_row")).select("_row.*")
        combined = flagged_input.unionByName(
            enable_shuffle_reuse(df).select("*", row_struct), allowMissingColumns=True
        )
    return df
