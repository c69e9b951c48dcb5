"""Entity resolution for ICNs that share site identifiers and may belong to the same individual."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from musterroll.functions.records import FORMER_POW, MERGED, is_valid_identifier
from musterroll.operators import graph
from musterroll.operators.ambiguity import find_shared_keys
from musterroll.operators.joins import found_in, join_on, lookup
from musterroll.operators.latest import deduplicate_with_count
from musterroll.operators.reuse import enable_shuffle_reuse
from musterroll.plans.links import (
    IDENTIFIER_SITE_KEY,
    LINK_KEY,
    latest_version_matches,
    link_states,
)
from musterroll.sources.scratch import ScratchFolder, materialize


def _filter_linkable_rows(log: DataFrame) -> DataFrame:
    """Drop rows with null keys or placeholder identifiers, which would link unrelated persons."""
    return log.dropna(subset=LINK_KEY).filter(
        is_valid_identifier(col("site_identifier"))
    )


def _get_shared_identifier_links(log: DataFrame) -> DataFrame:
    """Return the distinct links whose identifier has ever belonged to more than one person."""
    links = enable_shuffle_reuse(
        _filter_linkable_rows(log).select(*LINK_KEY).distinct()
    )
    return found_in(
        links, find_shared_keys(links, IDENTIFIER_SITE_KEY), IDENTIFIER_SITE_KEY
    )


def clusters(log: DataFrame) -> DataFrame:
    """Cluster persons by shared identifiers; return each with the cluster's lowest ICN and size."""
    with ScratchFolder(log.sparkSession, "clusters") as scratch:
        members = materialize(_find_cluster_members(log, scratch), "clusters")
    sizes = deduplicate_with_count(members.select("root"), "size")
    persons = log.select("icn").dropna().distinct()
    return persons.join(lookup(members, sizes, ["root"]), "icn", "left").select(
        "icn",
        coalesce("root", "icn").alias("cluster_icn"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def _find_cluster_members(log: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return each ``icn`` that shares an identifier, with its cluster's lowest ICN as ``root``.

    Each identifier is represented by its lowest ICN, and two representatives are connected if
    one person holds both identifiers. An identifier with millions of holders is therefore a
    single node in the connected components iterations.
    """
    links = scratch.save(_get_shared_identifier_links(log))
    representatives = links.groupBy(*IDENTIFIER_SITE_KEY).agg(
        F.min("icn").alias("first_holder")
    )
    memberships = join_on(links, representatives, IDENTIFIER_SITE_KEY).select(
        "icn", "first_holder"
    )
    memberships = scratch.save(memberships)

    person_nodes = memberships.groupBy("icn").agg(F.min("first_holder").alias("node"))
    edges = join_on(memberships, person_nodes, ["icn"]).select("first_holder", "node")
    roots = graph.connected_components(edges, scratch)
    return lookup(person_nodes, roots, ["node"]).select(
        "icn", coalesce("root", "node").alias("root")
    )


def resolve_merge_survivors(log: DataFrame) -> DataFrame:
    """Resolve each merged person to their direct successor and the merge chain's final survivor.

    The successor is the current holder of the merged identifier. A merged link is not current,
    so the successor is always a different person.
    """
    is_merged = latest_version_matches(col("active_code") == MERGED).alias("is_merged")
    states = enable_shuffle_reuse(
        link_states(_filter_linkable_rows(log), is_merged).drop("last_modified")
    )
    is_retired = col("is_merged") & ~col("is_current")
    reassigned_identifiers = (
        states.groupBy(*IDENTIFIER_SITE_KEY)
        .agg(
            F.min(when(col("is_current"), col("icn"))).alias("successor"),
            bool_or(is_retired).alias("given_up"),
        )
        .filter(col("given_up") & col("successor").isNotNull())
    )
    successors = (
        join_on(states.filter(is_retired), reassigned_identifiers, IDENTIFIER_SITE_KEY)
        .groupBy(col("icn").alias("node"))
        .agg(F.min("successor").alias("successor"))
    )
    with ScratchFolder(log.sparkSession, "survivors") as scratch:
        chains = materialize(graph.resolve_chain_ends(successors, scratch), "survivors")
    return chains.select(
        col("node").alias("icn"),
        col("successor").alias("successor_icn"),
        col("end").alias("survivor_icn"),
        col("hops").cast("int").alias("hop_count"),
        isnull("end").alias("ends_in_ring"),
    )


def _deduplicate_by_holder_set(links: DataFrame) -> DataFrame:
    """Keep the links of one identifier per distinct set of holders.

    True duplicates share several identifiers, which would make the traversal branch at each hop.
    Sets are compared by an order-independent 128-bit hash, so they are never collected.
    """
    digest = struct(*(bit_xor(xxhash64(lit(seed), "icn")) for seed in (0, 1)))
    representatives = (
        links.groupBy(*IDENTIFIER_SITE_KEY)
        .agg(digest.alias("holders"))
        .groupBy("holders")
        .agg(F.min(struct(*IDENTIFIER_SITE_KEY)).alias("first"))
    )
    return join_on(
        links, representatives.select("first.*"), IDENTIFIER_SITE_KEY, "left_semi"
    )


def compute_alias_distances(log: DataFrame, disability: DataFrame) -> DataFrame:
    """Find the nearest ICN in the disability table for each POW-flagged person missing from it.

    Persons and identifiers form a bipartite graph, which avoids pairwise edges between the
    holders of an identifier. Adjacent persons are therefore two hops apart.
    """
    person_node = struct(
        col("icn").alias("id"), lit(None).cast("long").alias("site_sid")
    )
    identifier_node = struct(col("site_identifier").alias("id"), "site_sid")
    with ScratchFolder(log.sparkSession, "aliases") as scratch:
        links = _deduplicate_by_holder_set(
            scratch.save(_get_shared_identifier_links(log))
        )
        edges = links.select(
            person_node.alias("person"), identifier_node.alias("identifier")
        )
        reachable = graph.find_nearest_source(
            edges, disability.select(person_node), scratch
        )
        nearest = reachable.filter(isnull("node.site_sid")).select(
            col("node.id").alias("icn"),
            col("source.id").alias("alias_icn"),
            (col("hops") / 2).cast("int").alias("hop_count"),
        )
        nearest = materialize(nearest, "aliases")

    flagged = (
        log.filter(col("pow_flag") == FORMER_POW).select("icn").dropna().distinct()
    )
    missing = flagged.join(disability.select("icn").distinct(), "icn", "left_anti")
    return missing.join(nearest, "icn", "left")
