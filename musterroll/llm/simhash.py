"""Group near-duplicate documents by 64-bit SimHash, using a pivot distance table.

The table holds the Hamming distance from each distinct fingerprint to each of the `PIVOTS`. By the
triangle inequality, two rows that differ by more than ``max_distance`` in any coordinate cannot
match. Only the candidate pairs that pass this filter are verified.

The table also provides the blocking keys. The first pivot is zero and the next 32 each set a
disjoint pair of bits, so a row's distance to one of them, minus its distance to zero, depends only
on those two bits. The 32 coordinates are assigned round-robin to ``max_distance + 3`` groups, and
each combination of three groups is hashed to a blocking key, called a cell. Matching fingerprints
agree on at least three whole groups, so they share a cell. Unrelated fingerprints collide in a
given cell about once in six million pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_and,
    bool_or,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    signum,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from musterroll.llm.forest import DisjointSet
from musterroll.llm.steps import (
    ROW_KEY,
    join_lookup,
    nest_docs,
    id_sort_key,
    save,
    save_result,
    variant,
    text_or_empty,
)
from musterroll.llm.tasks import map_arrow_columns, ship_library, to_utf8
from musterroll.llm.union_find import find_roots, replace_with_roots
from musterroll.sources.scratch import ScratchFolder

SEED = 42
PART_ROWS = 512

_CELL_PIVOTS = 32
_AGREEING_GROUPS = 3
_SHINGLE_BATCH_SIZE = 1 << 15

PIVOTS = np.array(
    [
        0,
        *(0b11 << 2 * pair for pair in range(_CELL_PIVOTS)),
        *(xxh64_intdigest(bytes([number])) for number in range(31)),
    ],
    np.uint64,
)


def near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are within ``max_distance`` bits; no pair is missed.

    Returns, for every row of ``docs`` (doc_id, text): ``doc_id``; the ``fingerprint`` as a long;
    ``component_id``, the smallest id in the connected component; and ``kept``, which is true for
    exactly one row per component, even among duplicate rows. Null, empty and blank texts have
    fingerprint zero and are matched normally. ``component_id`` is null if all of its ids are null.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    with ScratchFolder(docs.sparkSession, "simhash") as scratch:
        components = _assign_components(docs, shingle_words, max_distance, scratch)
        return save_result(components.drop("variant"), "near-duplicates").rows


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the rows that `near_duplicates` marks as kept, with all their columns."""
    with ScratchFolder(docs.sparkSession, "simhash") as scratch:
        keep_flags = (
            _assign_components(docs, shingle_words, max_distance, scratch)
            .groupBy(*ROW_KEY)
            .agg(bool_and("kept").alias("always"), bool_or("kept").alias("once"))
        )
        drop_keys = save_result(
            keep_flags.filter("NOT always").drop("always"), "near-duplicates"
        )
    retained_docs = join_lookup(nest_docs(docs), drop_keys, ROW_KEY, "left_anti")
    keep_once_keys = save_result(drop_keys.rows.filter("once"), "repeated-rows")
    if keep_once_keys.count:
        deduplicated = join_lookup(
            nest_docs(docs), keep_once_keys, ROW_KEY, "left_semi"
        ).dropDuplicates(list(ROW_KEY))
        retained_docs = retained_docs.union(deduplicated)
    return retained_docs.select("doc.*")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, scratch: ScratchFolder
) -> DataFrame:
    texts = docs.select("doc_id", variant(), text_or_empty())
    df = map_arrow_columns(
        texts,
        partial(_compute_fingerprints, shingle_words),
        ["text"],
        "fingerprint long",
    )
    df = save(df.withColumn("row", monotonically_increasing_id()), scratch).rows

    fingerprints = save(df.select("fingerprint").distinct(), scratch).rows
    roots = find_roots(
        find_spanning_edges(fingerprints, max_distance, scratch), scratch
    )
    df = replace_with_roots(
        df.withColumn("root", col("fingerprint")), roots, "root", "row"
    )
    first_row = F.min(struct(*id_sort_key(), "variant", "row")).alias("first")
    representatives = save(df.groupBy("root").agg(first_row), scratch)
    return join_lookup(df, representatives, ["root"], spread=["row"]).select(
        *ROW_KEY,
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("row") == col("first.row")).alias("kept"),
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash from the bits set in over half of the shingle hashes.

    Only A-Z are lowercased. A text shorter than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> tuple[list[int]]:
    return ([fingerprint(text, shingle_words) for text in to_utf8(texts)],)


def compute_pivot_distances(fingerprints: DataFrame) -> DataFrame:
    """Add ``distances``, the Hamming distances from each ``fingerprint`` to the `PIVOTS`."""
    diff_bits = (
        col("fingerprint").bitwiseXOR(pivot) for pivot in PIVOTS.view(np.int64).tolist()
    )
    distances = array(*(bit_count(bits).cast("byte") for bits in diff_bits))
    return fingerprints.withColumn("distances", distances)


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: ScratchFolder,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Return edges that form the same connected components as all pairs within ``max_distance``.

    To handle skew, large cells are split into parts of about ``part_rows`` rows. Each pair of parts
    forms a tile that can be processed independently.
    """
    if not 0 <= max_distance <= _CELL_PIVOTS - _AGREEING_GROUPS:
        raise ValueError(
            f"max_distance must lie between 0 and {_CELL_PIVOTS - _AGREEING_GROUPS}"
        )
    cells = _assign_cells(compute_pivot_distances(fingerprints), max_distance)
    num_parts = ceil(col("count") / part_rows).alias("parts")
    shared_cells = save(
        cells.groupBy("cell").count().filter("count > 1").select("cell", num_parts),
        scratch,
    )
    tiles = (
        join_lookup(cells, shared_cells, ["cell"], "inner")
        .withColumn("part", pmod(xxhash64("fingerprint"), "parts"))
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .select(
            xxhash64("cell", least("part", "other"), greatest("part", "other")).alias(
                "tile"
            ),
            signum(col("part") - col("other")).cast("byte").alias("side"),
            "fingerprint",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", bit_count("fingerprint"))
    )
    ship_library(fingerprints.sparkSession)
    # Recomputing pivot distances from the 8-byte fingerprint is cheaper than shuffling them.
    return compute_pivot_distances(tiles).mapInArrow(
        partial(_link_tiles, max_distance), "node long, root long"
    )


def _assign_cells(df: DataFrame, max_distance: int) -> DataFrame:
    distances = col("distances")
    num_groups = max_distance + _AGREEING_GROUPS
    offsets = [distances[1 + pivot] - distances[0] for pivot in range(_CELL_PIVOTS)]
    group_hashes = {
        f"g{g}": xxhash64(lit(g), *offsets[g::num_groups]) for g in range(num_groups)
    }
    cells = (
        xxhash64(*group_cols)
        for group_cols in combinations(group_hashes, _AGREEING_GROUPS)
    )
    cell = explode(array(*cells)).alias("cell")
    return df.withColumns(group_hashes).select("fingerprint", cell)


def _link_tiles(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges for each batch, buffering its last tile, which may continue in the next batch."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        pending = rows.slice(last_tile_start)
        yield _link_batch(rows.slice(0, last_tile_start), max_distance)
    if pending is not None:
        yield _link_batch(pending, max_distance)


def _link_batch(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Union the matching fingerprints within each tile and return (node, root) edges.

    Sweeps along the first pivot distance, comparing each row with those 1, 2, ... positions ahead.
    """
    tile, side, fingerprints = (
        batch[name].to_numpy() for name in ("tile", "side", "fingerprint")
    )
    distances = batch["distances"].flatten().to_numpy().reshape(-1, len(PIVOTS))
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    components = DisjointSet(len(nodes))
    active = np.arange(len(batch))
    for step in count(1):
        active = active[active + step < len(batch)]
        in_range = distances[active + step, 0] - distances[active, 0] <= max_distance
        active = active[in_range & (tile[active + step] == tile[active])]
        if not len(active):
            break
        left = active[side[active] == -side[active + step]]
        left = left[
            np.abs(distances[left] - distances[left + step]).max(axis=1) <= max_distance
        ]
        diff_bits = (fingerprints[left] ^ fingerprints[left + step]).view(np.uint64)
        left = left[np.bitwise_count(diff_bits) <= max_distance]
        components.unite(node_indices[left], node_indices[left + step])
    roots = nodes[components.roots]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )
