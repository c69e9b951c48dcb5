"""Count document tokens and update the counts incrementally as documents are edited."""

from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)

from musterroll.llm.count_tree import SPLIT_PATTERN, CountTree, PreTokenCounts
from musterroll.llm.steps import text_or_empty
from musterroll.llm.tasks import map_arrow_columns
from musterroll.llm.vocabularies import read_vocabulary
from musterroll.operators.joins import lookup

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
EDITS_TYPE = "array<struct<start:bigint,length:bigint,replacement:string>>"


def count_tokens(
    docs: DataFrame, rank_file: str | None = None, *, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Apply each document's edits and count its BPE tokens before and after.

    ``docs`` must have ``doc_id`` and ``text``, and may have ``edits`` (see `with_edits`) and a
    ``count_tree`` from a previous call. When a tree is present, only the text around each edit is
    re-encoded. Each output row has ``doc_id``, the edited ``text``, its ``count_tree``,
    ``n_tokens_before``, ``n_tokens``, ``n_edits`` and ``reencoded_chars`` (the number of characters
    re-encoded for the edits). Persist the result to use it in the next incremental run.

    ``rank_file`` is in tiktoken format. ``pattern`` must cover every character of any text, use no
    lookbehind, and look at most four characters past a match. Special tokens count as plain text.

    Null or empty text has zero tokens. Edits are clamped to the text bounds. An edit with a null
    start is skipped, and a null length or replacement is treated as empty. Duplicate rows are
    counted separately. Columns named ``edits`` or ``count_tree`` with unexpected types are ignored.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    optional_cols = {
        name: (
            col(name) if dict(docs.dtypes).get(name) == dtype else lit(None).cast(dtype)
        )
        for name, dtype in {"count_tree": "binary", "edits": EDITS_TYPE}.items()
    }
    input_df = docs.select(
        "doc_id",
        make_valid_utf8(text_or_empty()).alias("text"),
        *(column.alias(name) for name, column in optional_cols.items()),
    )
    return map_arrow_columns(
        input_df,
        partial(_count_batch, read_vocabulary(rank_file, DEFAULT_RANKS), pattern),
        ["text", "count_tree", "edits"],
        "text string, count_tree binary, n_tokens_before long, n_tokens long, n_edits long,"
        " reencoded_chars long",
    )


def with_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Join ``edits`` (doc_id, edit_no, start, length, replacement) to ``docs`` as a sorted array.

    An edit replaces ``length`` code points from the zero-based ``start``, relative to the text
    after all earlier edits. Edits are ordered by ``edit_no``, with ties broken by the remaining
    columns. Edits with a null ``doc_id`` or no matching document are ignored.
    """
    fields = col("start").cast("long"), col("length").cast("long"), "replacement"
    numbered_edit = struct("edit_no", struct(*fields).alias("edit"))
    sorted_edits = (
        sort_array(collect_list(numbered_edit))["edit"].cast(EDITS_TYPE).alias("edits")
    )
    return lookup(
        docs.drop("edits"), edits.groupBy("doc_id").agg(sorted_edits), ["doc_id"]
    )


@lru_cache(maxsize=1)
def _counts(rank_bytes: bytes, pattern: str) -> PreTokenCounts:
    return PreTokenCounts(rank_bytes, pattern)


def _count_batch(rank_bytes: bytes, pattern: str, *columns: pa.Array) -> list[tuple]:
    counts = _counts(rank_bytes, pattern)
    rows = zip(*(column.to_pylist() for column in columns))
    return list(zip(*(_count_document(counts, *row) for row in rows)))


def _count_document(
    counts: PreTokenCounts,
    text: str,
    tree_bytes: bytes | None,
    edits: list[dict] | None,
) -> tuple:
    tree = (
        CountTree.from_bytes(text, tree_bytes)
        if tree_bytes
        else CountTree.build(text, counts)
    )
    n_tokens_before = tree.n_tokens
    reencoded_chars = 0
    edits = [edit for edit in edits or () if edit and edit["start"] is not None]
    for edit in edits:
        bounds = edit["start"], edit["start"] + max(edit["length"] or 0, 0)
        start, end = (min(max(position, 0), len(tree.text)) for position in bounds)
        reencoded_chars += tree.replace(start, end, edit["replacement"] or "", counts)
    return (
        tree.text,
        tree.to_bytes(),
        n_tokens_before,
        tree.n_tokens,
        len(edits),
        reencoded_chars,
    )
