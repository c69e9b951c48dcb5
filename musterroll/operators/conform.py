"""Conform DataFrames to a target schema."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], input_name: str
) -> None:
    """Raise `MissingColumnsError` if any required column is missing, ignoring case."""
    available = {name.lower() for name in columns}
    missing = [name for name in required if name.lower() not in available]
    if missing:
        raise MissingColumnsError(
            f"{input_name} lacks the columns {', '.join(missing)}"
        )


def conform(rows: DataFrame, schema: StructType, **overrides: Column) -> DataFrame:
    """Select the columns of ``schema``, cast to its types as an ``INSERT`` would.

    Each column comes from ``overrides``, falling back to the input column of that name, then null.
    """
    return (rows.withColumns(overrides) if overrides else rows).to(schema.toNullable())


def align(updates: DataFrame, schema: StructType) -> DataFrame:
    """Like `conform`, but raise on a missing column, which a merge would overwrite with nulls."""
    require_columns(updates.columns, schema.names, "the update")
    return conform(updates, schema)
