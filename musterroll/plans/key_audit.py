"""Null and uniqueness checks for the key columns of stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from musterroll.operators.latest import deduplicate_with_count


def audit_keys(table: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Count the nulls, duplicates and conflicts in each key column.

    Returns one row per key column, even for an empty table. A duplicate key is a conflict if its
    rows are not all identical.
    """
    value_counts = (
        deduplicate_with_count(table, "copies")
        .unpivot("copies", list(keys), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.sum("copies").alias("rows"), count("*").alias("variants"))
    )
    zero_counts = table.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(keys))).alias("column_name"), lit(0).alias("rows")
    )
    is_not_null = col("value").isNotNull()
    row_count = col("rows")
    audit = (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(~is_not_null, row_count)).alias("null_rows"),
            count("value").alias("distinct_keys"),
            count_if(is_not_null & (row_count > 1)).alias("repeated_keys"),
            count_if(is_not_null & (col("variants") > 1)).alias("conflicting_keys"),
            F.max(when(is_not_null, row_count).otherwise(0)).alias("max_rows_per_key"),
        )
    )
    return audit.select(lit(table_name).alias("table_name"), "*")
