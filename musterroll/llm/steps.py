"""Helpers for materialising intermediate results, and for skew-safe joins and running totals."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    bool_or,
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    length,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from musterroll.operators.joins import lookup
from musterroll.sources.scratch import ScratchFolder

SALTS = 256
ROW_KEY = ("doc_id", "variant")

_ROW_OVERHEAD_BYTES = 32
_HASHED_BYTES_PER_TASK = 16 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class SavedDataset:
    """A DataFrame in shared storage, its row count, uncompressed bytes, and columns with nulls."""

    rows: DataFrame
    count: int
    size: int
    with_nulls: frozenset[str]


def save(df: DataFrame, scratch: ScratchFolder) -> SavedDataset:
    """Write a DataFrame to scratch storage, collecting its statistics during the write.

    The output survives executor loss, so Spark can clean up the upstream shuffle files immediately.
    """
    row_bytes = sum(
        (_estimate_bytes(col(f.name), f.dataType) for f in df.schema),
        _ROW_OVERHEAD_BYTES,
    )
    null_cols = array_compact(array(*(when(bool_or(isnull(c)), c) for c in df.columns)))
    metrics = {"count": F.count("*"), "size": F.sum(row_bytes), "nulls": null_cols}
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        saved_df, stats = scratch.save_measured(df, **metrics)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return SavedDataset(
        saved_df, stats["count"], stats["size"] or 0, frozenset(stats["nulls"])
    )


def save_result(df: DataFrame, label: str) -> SavedDataset:
    """Save data that a returned DataFrame depends on. As with a checkpoint, the files are kept."""
    return save(df, ScratchFolder(df.sparkSession, label))


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        extra_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        extra_bytes = sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            lit(8),
        )
    elif not isinstance(data_type, ArrayType):
        extra_bytes = lit(0)
    elif isinstance(
        data_type.elementType, StringType | BinaryType | StructType | ArrayType
    ):
        zero = lit(0).cast("long")
        extra_bytes = aggregate(
            value, zero, lambda acc, x: acc + _estimate_bytes(x, data_type.elementType)
        )
    else:
        extra_bytes = array_size(value).cast("long") * 8 + 16
    return coalesce(extra_bytes, lit(0)).cast("long") + 8


def join_lookup(
    df: DataFrame,
    lookup_table: SavedDataset,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to a saved ``lookup_table`` with few rows per key, using null-safe equality.

    The lookup table is broadcast if it fits within the session's broadcast threshold. Otherwise a
    shuffle join is used, whose skewed partitions adaptive query execution can split. If ``df`` is
    cheap to read twice, the join can also be salted: ``spread`` names columns that vary within a
    hot key and are hashed to one of `SALTS` salts. Lookup rows are replicated only to the salts
    that occur for their key.
    """

    def join(
        left: DataFrame, right: DataFrame, on: Sequence[str], join_type: str
    ) -> DataFrame:
        right_keys = {key: f"_right_{key}" for key in on}
        # Plain equality sorts faster, and is equivalent when the lookup key has no nulls.
        conditions = (
            f"{key} {'<=>' if key in lookup_table.with_nulls else '='} {right_keys[key]}"
            for key in on
        )
        joined = left.join(
            right.withColumnsRenamed(right_keys),
            expr(" AND ".join(conditions)),
            join_type,
        )
        return joined.drop(*right_keys.values())

    # Use the measured size: Spark estimates from file size, which is unreliable with compression.
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    if lookup_table.size <= conf.autoBroadcastJoinThreshold():
        return join(df, broadcast(lookup_table.rows), keys, how)
    fits_in_tasks = (
        lookup_table.size <= _HASHED_BYTES_PER_TASK * conf.numShufflePartitions()
    )
    lookup_df = lookup_table.rows.hint("shuffle_hash" if fits_in_tasks else "merge")
    if not spread:
        return join(df, lookup_df, keys, how)
    salted = df.withColumn("_salt", pmod(xxhash64(*spread), lit(SALTS)))
    salted_lookup = join(
        salted.select(*keys, "_salt").distinct(), lookup_df, keys, "inner"
    )
    return join(salted, salted_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def with_offset(
    df: DataFrame,
    output_col: str,
    amount: Column,
    *,
    keys: Sequence[str] = (),
    bucket: Column,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add an exclusive running total of ``amount`` per key, ordered by ``bucket``, then ``order``.

    To avoid skew, each window sorts one bucket's rows or one key's bucket totals, not a whole key.
    """
    df = df.withColumns({"_bucket": bucket, "_amount": amount.cast("long")})

    def sum_preceding(window: Window) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum("_amount").over(frame) - col("_amount")

    bucket_totals = df.groupBy(*keys, "_bucket").agg(F.sum("_amount").alias("_amount"))
    bucket_start = sum_preceding(Window.partitionBy(*keys).orderBy("_bucket"))
    bucket_starts = bucket_totals.select(*keys, "_bucket", bucket_start.alias("_start"))
    offset_in_bucket = sum_preceding(
        Window.partitionBy(*keys, "_bucket").orderBy(*order)
    )
    return (
        lookup(df, bucket_starts, [*keys, "_bucket"], null_safe=True)
        .withColumn(output_col, col("_start") + offset_in_bucket)
        .drop("_bucket", "_amount", "_start")
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def variant() -> Column:
    """Return a hash of the text. With ``doc_id`` it forms `ROW_KEY`, as ids may not be unique."""
    return xxhash64("text").alias("variant")


def id_sort_key(id_col: str = "doc_id") -> tuple[Column, Column]:
    """Return struct fields that sort by an id column, nulls last."""
    return isnull(id_col).alias("no_id"), col(id_col)


def nest_docs(docs: DataFrame) -> DataFrame:
    """Select `ROW_KEY` and nest all input columns in a ``doc`` struct to avoid name collisions."""
    return docs.select("doc_id", variant(), struct("*").alias("doc"))


def with_text(docs: DataFrame, text: Column) -> Column:
    """Return the ``doc`` struct from `nest_docs`, updating ``text`` and, if present, ``n_chars``."""
    doc = col("doc").withField("text", text)
    if "n_chars" not in docs.columns:
        return doc
    return doc.withField("n_chars", length(text).cast(docs.schema["n_chars"].dataType))
