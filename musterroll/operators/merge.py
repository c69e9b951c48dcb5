"""Upserts that take a target table and its updates and return the next version of the table.

They follow SQL's ``MERGE``: a null key matches nothing, an update applies to every target row with
its key, and all unmatched updates are inserted. Each uses a left join plus the inserts instead of
a full outer join, which Spark can neither split on a skewed key nor run as a broadcast. A small
batch of updates therefore shuffles only the keys of a large table, not its full rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from musterroll.operators.conform import align, conform
from musterroll.operators.joins import join_on, lookup, missing_from
from musterroll.operators.latest import deduplicate_with_count
from musterroll.operators.reuse import enable_shuffle_reuse
from musterroll.schemas import extend_schema

# Merge actions for an update. A superseded update is an overwrite replaced by a later batch.
INSERT, OVERWRITE, CONFLICT, SUPERSEDED = FATES = (
    "insert",
    "overwrite",
    "conflict",
    "superseded",
)


@dataclass(frozen=True)
class MergePlan:
    """An upsert that has been planned but not yet applied.

    Attributes:
        table: The existing rows of the target table.
        updates: The updates in the table's schema, each with its merge action in ``fate``. Both
            properties below read them, so materialize them first if they are expensive.
        key: The merge key column.
    """

    table: DataFrame
    updates: DataFrame
    key: str

    @property
    def rows(self) -> DataFrame:
        """The table after the upsert."""
        with_inserts = self.table.unionByName(self._updates_with(INSERT))
        joined = _join_updates(with_inserts, self._updates_with(OVERWRITE), self.key)
        return joined.select(
            *_build_updated_columns(with_inserts.columns, col("_update").isNotNull())
        )

    @property
    def conflicts(self) -> DataFrame:
        """The updates that are not applied because they target the same existing key."""
        return self._updates_with(CONFLICT)

    def _updates_with(self, action: str) -> DataFrame:
        return self.updates.filter(col("fate") == action).drop("fate")


def _join_updates(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Left join ``updates``, which must be unique by key, as the struct ``_update``."""
    return lookup(target, updates.select(key, struct("*").alias("_update")), [key])


def _build_updated_columns(
    columns: Sequence[str], should_update: Column
) -> list[Column]:
    """Take each column from the ``_update`` struct if ``should_update``, else keep its value."""
    update = col("_update")
    return [
        when(should_update, update[name]).otherwise(col(name)).alias(name)
        for name in columns
    ]


def _union_stored_keys(
    update_keys: DataFrame, target: DataFrame, key: str
) -> DataFrame:
    """Union ``update_keys`` with the key of every target row, flagged as ``_stored``."""
    stored_keys = target.select(key, lit(True).alias("_stored"))
    return update_keys.unionByName(stored_keys, allowMissingColumns=True)


def upsert(target: DataFrame, updates: DataFrame, key: str) -> MergePlan:
    """Plan a full-row upsert by ``key``. Multiple updates to one existing key are all conflicts."""
    updates = align(updates, target.schema)
    stored_count = count("_stored")
    update_count = count("*") - count("_stored")
    action = when(update_count == 1, OVERWRITE).when(update_count > 1, CONFLICT)
    matched_keys = (
        _union_stored_keys(updates.select(key), target, key)
        .groupBy(key)
        .agg(when(stored_count > 0, action).alias("fate"))
        .dropna()
    )
    return MergePlan(
        target, lookup(updates, matched_keys, [key]).fillna(INSERT, "fate"), key
    )


def upsert_in_order(
    target: DataFrame, updates: DataFrame, key: str, batch_col: str
) -> MergePlan:
    """Plan the equivalent of one `upsert` per non-null ``batch_col`` value, in ascending order.

    The table is rewritten once regardless of the number of batches. A new key is inserted from
    the first batch that contains it. After that it counts as existing, so its final values come
    from the last batch in which it has exactly one update.
    """
    schema = extend_schema(target.schema, _batch=updates.schema[batch_col].dataType)
    updates = align(updates.withColumn("_batch", col(batch_col)), schema)
    batch = col("_batch")
    is_single_update = col("_offered") == 1

    update_counts = enable_shuffle_reuse(
        deduplicate_with_count(updates.select(key, "_batch").dropna(), "_offered")
    )
    effective_batches = (
        _union_stored_keys(update_counts, target, key)
        .groupBy(key)
        .agg(
            when(count("_stored") == 0, F.min(batch)).alias("_inserting"),
            F.max(when(is_single_update, batch)).alias("_overwriting"),
        )
        .dropna(how="all", subset=["_inserting", "_overwriting"])
    )
    action = (
        when(batch == col("_inserting"), INSERT)
        .when(batch == col("_overwriting"), OVERWRITE)
        .when(is_single_update, SUPERSEDED)
        .otherwise(CONFLICT)
    )
    actions = lookup(update_counts, effective_batches, [key]).withColumn("fate", action)
    classified_updates = lookup(
        updates, actions.select(key, "_batch", "fate"), [key, "_batch"]
    )
    return MergePlan(
        target, classified_updates.drop("_batch").fillna(INSERT, "fate"), key
    )


def upsert_if_newer(
    target: DataFrame, updates: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Upsert, overwriting only rows with an earlier ``time_col``. Null timestamps are earliest.

    ``updates`` must have one row per key. Adds an ``outcome`` of 'updated', 'inserted' or 'kept'.
    """
    updates = align(updates, target.schema)
    update_time = col("_update")[time_col]
    is_newer = update_time.isNotNull() & (
        col(time_col).isNull() | (col(time_col) < update_time)
    )
    existing_rows = _join_updates(target, updates, key).select(
        *_build_updated_columns(target.columns, is_newer),
        when(is_newer, "updated").otherwise("kept").alias("outcome"),
    )
    inserts = missing_from(updates, target, [key]).withColumn(
        "outcome", lit("inserted")
    )
    return existing_rows.unionByName(inserts)


def upsert_columns(
    target: DataFrame,
    updates: DataFrame,
    key: str,
    value_col: str,
    column_conditions: Mapping[str, Column],
) -> DataFrame:
    """Upsert each update's ``value_col``, even if null, into one column, leaving the rest unchanged.

    ``column_conditions`` maps each column to the condition under which an update applies to it; at
    most one update may apply to each non-null key and column. All updates for a new key are
    combined into one row, and each update with a null key is inserted as a separate row.
    """
    column_updates = updates.select(
        key,
        *(
            when(condition, struct(value_col)).alias(f"_{name}")
            for name, condition in column_conditions.items()
        ),
    ).dropna(how="all", subset=[f"_{name}" for name in column_conditions])
    updates_by_key = (
        column_updates.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(*(F.max(f"_{name}").alias(f"_{name}") for name in column_conditions))
    )
    new_values = {name: col(f"_{name}")[value_col] for name in column_conditions}
    merged_values = {
        name: when(col(f"_{name}").isNull(), col(name)).otherwise(new_values[name])
        for name in column_conditions
    }
    existing_rows = conform(
        lookup(target, updates_by_key, [key]), target.schema, **merged_values
    )
    new_keys = updates_by_key.join(target.select(key).distinct(), key, "left_anti")
    inserts = new_keys.unionByName(column_updates.filter(col(key).isNull()))
    return existing_rows.unionByName(conform(inserts, target.schema, **new_values))


def replace_keys(
    target: DataFrame,
    replacements: DataFrame,
    keys: Sequence[str],
    touched: DataFrame | None = None,
) -> DataFrame:
    """Delete the target rows whose key is in ``touched`` (null-safe) and insert ``replacements``.

    ``touched`` defaults to ``replacements``; any extra keys in it are deleted without replacement.
    In either case it must have only a few rows per key.
    """
    touched = replacements if touched is None else touched
    unchanged_rows = join_on(target, touched, keys, "left_anti", null_safe=True)
    return unchanged_rows.unionByName(align(replacements, target.schema))


def diff_rows(before: DataFrame, after: DataFrame, delta_col: str) -> DataFrame:
    """Return the distinct rows whose count differs between ``before`` and ``after`` (null-safe).

    ``delta_col`` holds the change in count: positive for added rows, negative for removed rows.
    """
    deltas = after.withColumn(delta_col, lit(1)).unionByName(
        before.withColumn(delta_col, lit(-1))
    )
    return (
        deltas.groupBy(*after.columns)
        .agg(F.sum(delta_col).alias(delta_col))
        .filter(col(delta_col) != 0)
    )
