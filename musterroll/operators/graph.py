"""Graph algorithms implemented as iterative joins, for any path length and node degree.

Each iteration is checkpointed to the caller's scratch folder, and its convergence metrics are
collected during that write. The returned DataFrames are also backed by that folder.
"""

from itertools import count
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
)

from musterroll.operators.joins import join_on, lookup
from musterroll.operators.reuse import enable_shuffle_reuse
from musterroll.sources.scratch import ScratchFolder, observe_metrics


def connected_components(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Label each ``node`` with its component's smallest node as ``root``, ignoring self-loops.

    ``edges`` has two columns. The edges are rewired until every component is a star around its
    smallest node, using the alternating large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). A chain of n nodes takes about
    log n iterations, and the number of edges never grows.
    """
    src_col, dst_col = edges.columns
    edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = scratch.save(edges.distinct())
    metrics = {"moved": True}
    while metrics["moved"]:
        rewired = _small_star(enable_shuffle_reuse(_large_star(edges)))
        edges, metrics = scratch.save_measured(rewired, moved=bool_or("moved"))
    roots = edges.select(col("root").alias("node"), "root").distinct()
    return edges.select("node", "root").unionByName(roots)


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if smaller."""
    with_min_root = lookup(
        edges, _min_root_per_node(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return with_min_root.select(
        "node",
        coalesce("lowest", "root").alias("root"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    needs_rewiring = col("root") != col("lowest")
    rewired = lookup(edges, _min_root_per_node(edges), ["node"]).select(
        when(needs_rewiring, col("root")).otherwise(col("node")).alias("node"),
        col("lowest").alias("root"),
        (col("moved") | needs_rewiring).alias("moved"),
    )
    return rewired.groupBy("node", "root").agg(bool_or("moved").alias("moved"))


def resolve_chain_ends(successors: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Follow the ``successor`` pointers from each ``node`` to its terminal node.

    Adds the terminal node as ``end`` and the number of ``hops``; both are null if the chain enters
    a cycle. Every iteration doubles the distance covered. If an iteration resolves no chain, the
    remaining ones never terminate, since a longer chain would contain one resolved in it.
    """
    chains = successors.select(
        "node",
        "successor",
        col("successor").alias("end"),
        lit(1).cast("long").alias("hops"),
        lit(False).alias("ended"),
    )
    unresolved_count = count_if(~col("ended"))
    chains, metrics = scratch.save_measured(chains, open=unresolved_count)
    previous_unresolved = None
    while metrics["open"] not in (0, previous_unresolved):
        previous_unresolved = metrics["open"]
        chains, metrics = scratch.save_measured(
            _pointer_jump(chains), open=unresolved_count
        )
    result_cols = {name: when(col("ended"), col(name)) for name in ("end", "hops")}
    return chains.withColumns(result_cols).drop("ended")


def _pointer_jump(chains: DataFrame) -> DataFrame:
    """Extend each chain with the chain that starts at its current end node."""
    next_chains = chains.select(
        col("node").alias("end"), struct("end", "hops", "ended").alias("onward")
    )
    return lookup(chains, next_chains, ["end"]).select(
        "node",
        "successor",
        coalesce("onward.end", "end").alias("end"),
        (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
        coalesce("onward.ended", lit(True)).alias("ended"),
    )


def find_nearest_source(
    edges: DataFrame, sources: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Return the nearest ``source`` and the ``hops`` to it for each ``node`` that can reach one.

    ``edges`` has two columns and lists each undirected edge once; ``sources`` has one column. Ties
    go to the smallest source. Distances propagate as in Bellman-Ford, but a chain of degree-2 nodes
    is traversed in one step, so a chain of n nodes takes about log n iterations.
    """
    src_col, dst_col = edges.columns
    directed_edges = scratch.save(
        edges.select(
            inline(
                array(
                    _directed_edge(src_col, dst_col), _directed_edge(dst_col, src_col)
                )
            )
        )
    )
    neighbours = directed_edges.groupBy("node").agg(
        F.count("*").alias("degree"),
        F.min("neighbour").alias("left"),
        F.max("neighbour").alias("right"),
    )
    source_nodes = sources.toDF("node").distinct().withColumn("source", col("node"))
    nodes = scratch.save(neighbours.join(source_nodes, "node", "left"))

    chain_nodes = nodes.filter((col("degree") == 2) & isnull("source"))
    weighted_edges = directed_edges.withColumn("length", lit(1)).unionByName(
        _build_shortcut_edges(chain_nodes, scratch)
    )
    frontier = nodes.dropna(subset="source").select(
        "node", struct(lit(0).cast("long").alias("hops"), "source").alias("way")
    )
    # Each iteration appends only the paths it improved, which form the next frontier.
    path_log_name = f"ways-{uuid4().hex}"
    for iteration in count():
        frontier, observation = observe_metrics(
            frontier.withColumn("pass", lit(iteration)), ways=F.count("*")
        )
        paths = scratch.append(path_log_name, frontier)
        if not observation.get["ways"]:
            break
        frontier = _relax_edges(
            paths, paths.filter(col("pass") == iteration), weighted_edges
        )
    shortest_paths = paths.groupBy("node").agg(F.min("way").alias("way"))
    return shortest_paths.select("node", "way.source", "way.hops")


def _directed_edge(src_col: str, dst_col: str) -> Column:
    return struct(col(src_col).alias("node"), col(dst_col).alias("neighbour"))


def _build_shortcut_edges(chain_nodes: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Extend each edge into a chain of degree-2 nodes to a weighted shortcut to the chain's end."""

    def build_transition(prev_col: str, next_col: str) -> Column:
        return struct(
            _directed_edge(prev_col, "node").alias("node"),
            _directed_edge("node", next_col).alias("successor"),
        )

    transitions = chain_nodes.select(
        inline(
            array(build_transition("left", "right"), build_transition("right", "left"))
        )
    )
    shortcuts = resolve_chain_ends(transitions, scratch).dropna(subset="end")
    return shortcuts.select(
        "node.node", "end.neighbour", (col("hops") + 1).alias("length")
    )


def _relax_edges(
    known_paths: DataFrame, frontier: DataFrame, weighted_edges: DataFrame
) -> DataFrame:
    """Extend the frontier's paths along every edge, keeping those that improve on known paths."""
    extended_path = struct(
        (col("way.hops") + col("length")).alias("hops"), "way.source"
    )
    candidates = join_on(
        weighted_edges, frontier.withColumnRenamed("node", "neighbour"), ["neighbour"]
    )
    candidates = enable_shuffle_reuse(
        candidates.groupBy("node").agg(F.min(extended_path).alias("way"))
    )
    existing_paths = join_on(known_paths, candidates, ["node"], "left_semi")
    current_best = existing_paths.groupBy("node").agg(F.min("way").alias("to_beat"))
    is_improvement = isnull("to_beat") | (col("way") < col("to_beat"))
    return (
        lookup(candidates, current_best, ["node"])
        .filter(is_improvement)
        .select("node", "way")
    )
