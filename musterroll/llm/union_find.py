"""Find the connected components of an edge list with union-find, using only DataFrames."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least

from musterroll.llm.steps import SavedDataset, join_lookup, save
from musterroll.sources.scratch import ScratchFolder

_LINKS_PER_TASK = 500_000


def find_roots(
    edges: DataFrame, scratch: ScratchFolder, roots: SavedDataset | None = None
) -> SavedDataset:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two columns. Each iteration makes every root a child of its smallest
    neighbour, compresses the resulting paths, and contracts the edges onto the remaining roots.
    The number of roots left to merge at least halves every two iterations. Pass a previous result
    as ``roots`` to update it incrementally.
    """
    pending = save(_orient_edges(edges.toDF("node", "root")), scratch)
    if roots:
        pending = _coalesce_and_save(
            _contract_edges(pending.rows, roots), pending.count, scratch
        )
    while pending.count:
        parents_df = pending.rows.groupBy("node").agg(F.min("root").alias("root"))
        new_roots = _compress_paths(
            _coalesce_and_save(parents_df, pending.count, scratch), scratch
        )
        pending = _coalesce_and_save(
            _contract_edges(pending.rows, new_roots), pending.count, scratch
        )
        if roots:
            merged_df = replace_with_roots(roots.rows, new_roots, "root").unionByName(
                new_roots.rows
            )
            new_roots = _coalesce_and_save(
                merged_df, roots.count + new_roots.count, scratch
            )
        roots = new_roots
    return roots or pending


def replace_with_roots(
    df: DataFrame, roots: SavedDataset, column: str, *spread: str
) -> DataFrame:
    """Replace each node in ``column`` with its root. ``spread`` is passed to `join_lookup`."""
    lookup_df = roots.rows.select(col("node").alias(column), col("root").alias("_root"))
    joined_df = join_lookup(df, replace(roots, rows=lookup_df), [column], spread=spread)
    return joined_df.withColumn(column, coalesce("_root", column)).drop("_root")


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    return edges.filter(col("node") != col("root")).select(*endpoints).distinct()


def _contract_edges(edges: DataFrame, roots: SavedDataset) -> DataFrame:
    return _orient_edges(
        replace_with_roots(replace_with_roots(edges, roots, "node"), roots, "root")
    )


def _compress_paths(parents: SavedDataset, scratch: ScratchFolder) -> SavedDataset:
    """Point each node at its grandparent (pointer jumping) until every node points at its root."""
    while True:
        df = replace_with_roots(
            parents.rows.withColumn("was", col("root")), parents, "root"
        )
        df, metrics = scratch.save_measured(
            df.coalesce(_num_partitions(parents.count)),
            moved=bool_or(col("root") != col("was")),
        )
        if not metrics["moved"]:
            return parents
        parents = replace(parents, rows=df.drop("was"))


def _coalesce_and_save(
    df: DataFrame, row_count: int, scratch: ScratchFolder
) -> SavedDataset:
    return save(df.coalesce(_num_partitions(row_count)), scratch)


def _num_partitions(row_count: int) -> int:
    """Scale partitions with the row count, so later, smaller iterations use fewer tasks and files."""
    return row_count // _LINKS_PER_TASK + 1
