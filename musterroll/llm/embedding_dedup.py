"""Find near-duplicate embeddings by cosine similarity, prefiltering with tiled int8 products.

A unit vector x is quantised to integers q with scale s and quantisation error
e = |x - s q|. By Cauchy-Schwarz, the cosine similarity of x and y is at most

    s_x s_y (q_x . q_y) + e_x + e_y + e_x e_y.

Only candidate pairs whose upper bound meets the threshold are verified in double precision, so
quantisation introduces no false negatives or false positives.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from musterroll.llm.forest import DisjointSet
from musterroll.llm.steps import join_lookup, save, save_result
from musterroll.llm.tasks import flatten_bytes, ship_library
from musterroll.llm.union_find import find_roots, replace_with_roots
from musterroll.sources.scratch import ScratchFolder

TILE_VALUES = 1 << 22

_BLOCK_ROWS = 1024
_VERIFY_BATCH_VALUES = 1 << 19
# Allows for rounding error when the upper bound is computed in single precision.
_TOLERANCE = 1e-5
# Maximum dimension for which int8 dot products are exact in single precision.
_MAX_EXACT_FLOAT32_DIMS = (1 << 24) // 127**2


def embedding_duplicates(
    vectors: DataFrame, *, threshold: float = 0.9, tile_values: int = TILE_VALUES
) -> DataFrame:
    """Link every pair of vectors whose cosine similarity is at least ``threshold``.

    Returns one row per row of ``vectors`` (vec_id, embedding), with ``vec_id``, ``n_links`` (the
    number of other rows directly linked to it), ``component_id`` (the smallest ID in its connected
    component) and ``kept`` (whether ``component_id`` equals ``vec_id``).

    Null, empty and zero vectors are never linked, nor are vectors with a null or non-finite
    element or pairs with different dimensions. Duplicate rows link to each other and get the same
    result. ``component_id`` is null only if every ID in the component is null.
    Other columns are ignored, and empty input produces an empty result.

    Identical vectors are deduplicated before comparison. Each task processes at most two tiles of
    about ``tile_values`` elements and emits one row per linked vector, regardless of the number of
    matching pairs. The search is exhaustive, so it is quadratic in the number of distinct vectors.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    with ScratchFolder(spark, "embedding-dedup") as scratch:
        quantised = save(_quantise_vectors(vectors), scratch).rows
        aggs = (
            first(name).alias(name) for name in ("embedding", "codes", "scale", "error")
        )
        deduped = (
            quantised.dropna(subset="digest")
            .groupBy("digest")
            .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"), *aggs)
            .withColumns(
                {"node": monotonically_increasing_id(), "width": length("codes")}
            )
        )
        deduped = save(deduped, scratch).rows

        def link_tile_pair(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            return _link_tiles(table, *(part.as_py() for part in key), threshold)

        edges = _assign_tile_pairs(deduped, tile_values, scratch).groupBy(
            "width", "low", "high"
        )
        edges = save(
            edges.applyInArrow(link_tile_pair, "node long, root long, links long"),
            scratch,
        ).rows
        roots = find_roots(edges.select("node", "root"), scratch)
        degrees = save(
            edges.groupBy("node").agg(F.sum("links").alias("links")), scratch
        )

        nodes = deduped.select(
            "digest", "first_id", "copies", "node", col("node").alias("root")
        )
        nodes = replace_with_roots(join_lookup(nodes, degrees, ["node"]), roots, "root")
        labels = save(
            nodes.groupBy("root").agg(F.min("first_id").alias("component_id")), scratch
        )
        n_links = coalesce("links", lit(0)) + col("copies") - 1
        node_stats = join_lookup(nodes, labels, ["root"], spread=["node"]).select(
            "digest", n_links.alias("n_links"), "component_id"
        )
        ids = quantised.select("vec_id", "digest")
        component_id = coalesce("component_id", "vec_id")
        result = join_lookup(
            ids, save(node_stats, scratch), ["digest"], spread=["vec_id"]
        ).select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
        return save_result(result, "embedding-duplicates").rows


def quantise(vector: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Normalise and quantise a vector, returning its int8 codes, scale and L2 error."""
    unit_vector = _rescale(vector)
    unit_vector /= sqrt(unit_vector @ unit_vector)
    scale = np.abs(unit_vector).max() / 127
    codes = np.rint(unit_vector / scale)
    residual = unit_vector - scale * codes
    return codes.astype(np.int8), scale, sqrt(residual @ residual)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale by a power of two in float64, so cosines stay exact and squares cannot overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])


def _quantise_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select("vec_id", "embedding")
    column_types = {
        "digest": "binary",
        "codes": "binary",
        "scale": "double",
        "error": "double",
    }

    def encode_vector(vector: np.ndarray | None) -> tuple:
        if vector is None or not np.isfinite(vector).all() or not vector.any():
            return None, None, None, None
        codes, scale, error = quantise(vector)
        return sha256(vector.astype(np.float64)).digest(), codes.tobytes(), scale, error

    def quantise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(
                *map(encode_vector, batch["embedding"].to_numpy(zero_copy_only=False))
            )
            for (name, dtype), values in zip(column_types.items(), columns):
                batch = batch.append_column(name, pa.array(values, dtype))
            yield batch

    placeholder_columns = {
        name: lit(None).cast(dtype) for name, dtype in column_types.items()
    }
    return df.mapInArrow(quantise_batches, df.withColumns(placeholder_columns).schema)


def _assign_tile_pairs(
    df: DataFrame, tile_values: int, scratch: ScratchFolder
) -> DataFrame:
    """Hash-partition vectors into tiles and replicate each to every pair containing its tile."""
    min_tiles = ceil(sqrt(2 * df.sparkSession.sparkContext.defaultParallelism))
    n_tiles = F.ceil(count("*") * col("width") / tile_values)
    tile_counts = df.groupBy("width").agg(
        greatest(n_tiles, lit(min_tiles)).alias("tiles")
    )
    return (
        join_lookup(df, save(tile_counts, scratch), ["width"], spread=["node"])
        .withColumn("tile", pmod(xxhash64("digest"), "tiles"))
        .withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
        .withColumns({"low": least("tile", "other"), "high": greatest("tile", "other")})
        .drop("digest", "first_id", "tiles", "other")
    )


@dataclass(frozen=True)
class _Tiles:
    """The original and quantised vectors processed by a single task."""

    originals: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    def screen(
        self, left: slice, right: slice, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs from two row blocks whose upper bound meets the threshold."""
        dtype = (
            np.float32 if self.codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMS else np.float64
        )
        products = self.codes[left].astype(dtype) @ self.codes[right].astype(dtype).T
        if left == right:
            np.fill_diagonal(products, -np.inf)
        products *= self.scales[right]
        scales = self.scales[left, None]
        err_x = self.errors[left, None]
        err_y = self.errors[right]
        cutoffs = threshold - _TOLERANCE - err_x
        row_max = products.max(axis=1, keepdims=True)
        rows = np.flatnonzero(scales * row_max + (1 + err_x) * err_y.max() >= cutoffs)
        bounds = scales[rows] * products[rows] + (1 + err_x[rows]) * err_y
        row_idx, col_idx = np.nonzero(bounds >= cutoffs[rows])
        left_idx = rows[row_idx] + left.start
        right_idx = col_idx + right.start
        return left_idx[left_idx < right_idx], right_idx[left_idx < right_idx]

    def cosines(self, left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        """Compute the cosine similarity of each pair of rows in double precision."""
        cosines = np.empty(len(left_idx))
        unique_idx, inverse_idx = np.unique([left_idx, right_idx], return_inverse=True)
        vectors = _rescale(self.originals[unique_idx])
        sq_norms = np.vecdot(vectors, vectors)
        batch_size = max(1, _VERIFY_BATCH_VALUES // self.codes.shape[1])
        for start in range(0, len(left_idx), batch_size):
            x, y = inverse_idx[:, start : start + batch_size]
            products = np.vecdot(vectors[x], vectors[y])
            cosines[start : start + batch_size] = products / np.sqrt(
                sq_norms[x] * sq_norms[y]
            )
        return cosines


def _link_tiles(
    table: pa.Table, dim: int, low: int, high: int, threshold: float
) -> pa.Table:
    table = table.sort_by("tile")
    tiles = _Tiles(
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, dim),
        flatten_bytes(table["codes"].combine_chunks())[0]
        .view(np.int8)
        .reshape(-1, dim),
        table["scale"].to_numpy().astype(np.float32),
        table["error"].to_numpy().astype(np.float32),
    )
    nodes = table["node"].to_numpy()
    copies = table["copies"].to_numpy()
    tile_boundary = int(np.count_nonzero(table["tile"].to_numpy() == low))
    disjoint_set = DisjointSet(len(nodes))
    degrees = np.zeros(len(nodes), np.int64)
    for left in _iter_blocks(0, tile_boundary):
        for right in _iter_blocks(
            left.start if low == high else tile_boundary, len(nodes)
        ):
            left_idx, right_idx = tiles.screen(left, right, threshold)
            is_match = tiles.cosines(left_idx, right_idx) >= threshold
            left_idx = left_idx[is_match]
            right_idx = right_idx[is_match]
            np.add.at(degrees, left_idx, copies[right_idx])
            np.add.at(degrees, right_idx, copies[left_idx])
            disjoint_set.unite(left_idx, right_idx)
    result = pa.table(
        {"node": nodes, "root": nodes[disjoint_set.roots], "links": degrees}
    )
    return result.filter(degrees > 0)


def _iter_blocks(start: int, end: int) -> Iterator[slice]:
    return (
        slice(row, min(row + _BLOCK_ROWS, end))
        for row in range(start, end, _BLOCK_ROWS)
    )
