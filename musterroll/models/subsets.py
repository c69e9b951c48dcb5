"""Subsets of a small set of columns, encoded as bitmasks in which bit i represents column i."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, getbit, lit, sequence, when


def explode_subsets(df: DataFrame, values: Sequence[Column]) -> DataFrame:
    """Repeat each row once per ``subset`` of its non-null ``values``, including the empty subset."""
    non_null_mask = sum(
        value.isNotNull().cast("int") * (1 << bit) for bit, value in enumerate(values)
    )
    subsets = explode(sequence(lit(0), lit(2 ** len(values) - 1)))
    subset = col("subset")
    return df.withColumn("subset", subsets).filter(
        subset.bitwiseAND(non_null_mask) == subset
    )


def subset_values(values: Sequence[Column]) -> list[Column]:
    """Return ``values`` with those outside the row's ``subset`` set to null."""
    return [
        when(getbit("subset", lit(bit)) == 1, value) for bit, value in enumerate(values)
    ]
