"""Edit-distance similarity join within blocks, without comparing every pair in a block.

Each string is split into segments. Two edits affect at most two segments, so any string within two
edits contains all the other segments at nearly the same offsets. Each string is therefore indexed
under one signature per pair of masked segments, and each string at least as long probes for the
signatures that it could contain. This is the pigeonhole filter of Li et al., "PASS-JOIN" (2011),
with most of the string in every signature, so that a common surname alone produces no candidates.
There are no false negatives, and the number of signatures does not grow with string length.
"""

import json
from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import add, and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    floor,
    from_json,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    nullif,
    struct,
    substring,
    xxhash64,
)

from musterroll.operators.joins import join_on
from musterroll.operators.reuse import enable_shuffle_reuse

MAX_EDITS = 2
_NUM_SEGMENTS = 6

# (first masked segment, its length delta, second masked segment, total length delta)
SegmentMask = tuple[int, int, int, int]


def _generate_segment_masks(length_deltas: Sequence[int]) -> list[SegmentMask]:
    """Return all masks of two segments whose lengths each changed by one of ``length_deltas``."""
    masks = {
        (
            first,
            first_delta if second > first + 1 else 0,
            second,
            first_delta + second_delta,
        )
        for first, second in combinations(range(_NUM_SEGMENTS), 2)
        for first_delta in length_deltas
        for second_delta in length_deltas
        if first_delta + second_delta >= 0
    }
    return sorted(masks)


def _build_signatures(
    values: DataFrame,
    block_cols: Sequence[str],
    text_cols: Sequence[str],
    masks: list[SegmentMask],
    id_alias: str,
) -> DataFrame:
    """Build one ``signature`` per value and mask, with the value's id in column ``id_alias``."""
    first, first_delta, second, total_delta = (col("_cut")[index] for index in range(4))
    text = col("_text")
    base_length = length(text) - total_delta

    def extract_segments(start, stop, offset):
        begin, end = (
            floor(base_length * boundary / _NUM_SEGMENTS).cast("int")
            for boundary in (start, stop)
        )
        return substring(text, begin + offset + 1, end - begin)

    unmasked = [
        extract_segments(0, first, 0),
        extract_segments(first + 1, second, first_delta),
    ]
    unmasked.append(extract_segments(second + 1, _NUM_SEGMENTS, total_delta))
    return (
        values.select("_id", "_value.*")
        .withColumn("_text", concat_ws(" ", *text_cols))
        .withColumn(
            "_cut", explode(from_json(lit(json.dumps(masks)), "array<array<int>>"))
        )
        .select(
            xxhash64(*block_cols, base_length, first, second, *unmasked).alias(
                "signature"
            ),
            col("_id").alias(id_alias),
        )
    )


def find_similar_pairs(
    df: DataFrame, entity_col: str, block_cols: Sequence[str], text_cols: Sequence[str]
) -> DataFrame:
    """Find pairs of rows from different entities in the same block with similar ``text_cols``.

    Rows are similar if their edit distances sum to at most `MAX_EDITS`. Each pair is returned once,
    as the structs ``one`` and ``other`` with the total ``distance``. Blocking and text columns
    must not be null.

    The search runs on distinct values, shuffles only their ids, and compares each value pair once.
    Full rows are joined back last, so duplicate values are expanded only for matching pairs.
    """
    value = struct(*block_cols, *text_cols).alias("_value")
    values = df.select(value).distinct().withColumn("_id", xxhash64("_value"))
    values = enable_shuffle_reuse(values)
    # Force a sort-merge join: Spark underestimates the exploded signatures and would broadcast them.
    candidates = (
        join_on(
            _build_signatures(
                values, block_cols, text_cols, _generate_segment_masks([0]), "_a"
            ).hint("merge"),
            _build_signatures(
                values, block_cols, text_cols, _generate_segment_masks([-1, 0, 1]), "_b"
            ),
            ["signature"],
        )
        .filter(col("_a") != col("_b"))
        .select(least("_a", "_b").alias("_a"), greatest("_a", "_b").alias("_b"))
        .distinct()
        .union(values.select("_id", "_id"))
    )
    for side in "ab":
        candidates = join_on(candidates, values.toDF(side, f"_{side}"), [f"_{side}"])

    a, b = col("a"), col("b")
    same_block = reduce(and_, (a[name] == b[name] for name in block_cols))
    distances = (levenshtein(a[name], b[name], MAX_EDITS) for name in text_cols)
    total_distance = reduce(add, (nullif(distance, lit(-1)) for distance in distances))
    scored = enable_shuffle_reuse(
        candidates.filter(same_block).select(a, b, total_distance.alias("distance"))
    )
    pairs = scored.filter(col("distance") <= MAX_EDITS)
    for side, name in {"a": "one", "b": "other"}.items():
        pairs = join_on(
            pairs, df.select(value, struct(*df.columns)).toDF(side, name), [side]
        )

    left_entity = col("one")[entity_col]
    right_entity = col("other")[entity_col]
    is_canonical_pair = (left_entity < right_entity) | (
        (left_entity > right_entity) & (a != b)
    )
    return pairs.filter(is_canonical_pair).select("one", "other", "distance")
