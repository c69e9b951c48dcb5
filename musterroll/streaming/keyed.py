"""Merge-on-read tables with one row per key, where each micro-batch appends only changed rows.

All batches append to the `CHANGES` part, and reads resolve the current row for each key. `compact`
removes superseded rows; like any other writer, it must not run while the table's stream is active.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from musterroll.operators.latest import get_max_row_per_key
from musterroll.sources.stored_table import StoredTable
from musterroll.streaming.runner import Change

CHANGES = "changes"

_VERSION, _PRESENT = "_version", "_present"


def upsert(
    table: StoredTable,
    updates_df: DataFrame,
    key_columns: Sequence[str],
    *,
    touched: DataFrame | None = None,
    precedence: Sequence[str] = (),
) -> Change:
    """Build a change that upserts ``updates_df`` and deletes any ``touched`` keys missing from it.

    If ``precedence`` is given, a row takes effect only if it is greater than or equal to the key's
    existing row when compared by those columns.
    """
    changes_df = updates_df.withColumn(_PRESENT, lit(True))
    if touched is not None:
        tombstones_df = touched.select(*key_columns, lit(False).alias(_PRESENT))
        changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
    return Change(
        append={CHANGES: changes_df.withColumn(_VERSION, lit(table.version() + 1))},
        notes={"key": list(key_columns), "precedence": list(precedence)},
    )


def read(table: StoredTable) -> DataFrame:
    """Return the current row for each key."""
    return _get_current_rows(table).drop(_VERSION, _PRESENT)


def compact(table: StoredTable) -> None:
    """Rewrite the table with only its current rows."""
    table.commit(replace={CHANGES: _get_current_rows(table)})


def _get_current_rows(table: StoredTable) -> DataFrame:
    changes_df = table.read(CHANGES)
    metadata = table.notes()
    order_by = [*metadata["precedence"], _VERSION, _PRESENT]
    order_by += [
        name for name in changes_df.columns if name not in (*metadata["key"], *order_by)
    ]
    return (
        get_max_row_per_key(changes_df, metadata["key"], order_by)
        .filter(_PRESENT)
        .select(*changes_df.columns)
    )
