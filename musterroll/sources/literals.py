"""Small DataFrames of literal rows, with exact size statistics for Spark's planner."""

from collections.abc import Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_dataframe(
    spark: SparkSession, schema: StructType, *rows: Sequence[Any]
) -> DataFrame:
    """Create a DataFrame from zero or more rows. Unlike a list, Arrow needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
