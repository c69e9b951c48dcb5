"""Helpers for comparing query results and inspecting physical plans."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO

import duckdb
from pyspark.sql import DataFrame, SparkSession

from musterroll.sources.archive import TABLES

# Map DuckDB type names to Spark's where they differ. DuckDB sums integers in 128 bits (hugeint).
_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "hugeint": "bigint",
    "timestamp": "timestamp_ntz",
}


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return rows as an unordered multiset, rounding floats to nine significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def run_sql(archive_path: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` on an archive in DuckDB and return the (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{archive_path}/{name}.parquet'"
            )
        result = connection.sql(sql)
        types = (_SPARK_TYPES.get(dtype.id, dtype.id) for dtype in result.types)
        return list(zip(result.columns, types)), result.fetchall()


def _capture_explain_output(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_non_adaptive_plan(df: DataFrame) -> str:
    """Return the physical plan with AQE disabled, so reused exchanges show before execution."""
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(df.sparkSession, overrides):
        return _capture_explain_output(df)


def get_final_adaptive_plan(df: DataFrame) -> str:
    """Execute the query and return the final physical plan chosen by AQE."""
    df.collect()
    return _capture_explain_output(df).split("== Initial Plan ==")[0]


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
