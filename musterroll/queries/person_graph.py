"""Graph queries over persons connected by shared identifiers."""

from pyspark.sql import DataFrame, SparkSession

from musterroll.jobs.workspace import DISABILITY
from musterroll.plans import person_graph
from musterroll.queries import shared_sql as sql
from musterroll.queries.replay import open_archive

_IS_LINKABLE = "icn IS NOT NULL AND site_sid IS NOT NULL AND regexp_matches(site_identifier, '[1-9]')"
_NEIGHBOURS = f"""(
    WITH ties AS (
        SELECT DISTINCT icn, site_sid, site_identifier FROM site_associations WHERE {_IS_LINKABLE})
    SELECT DISTINCT one.icn, other.icn AS neighbour
    FROM ties one JOIN ties other USING (site_sid, site_identifier) WHERE one.icn <> other.icn)"""


def person_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster suspected duplicate ICNs into connected components over shared identifiers.

    Placeholder identifiers such as 'UNKNOWN' do not create edges.
    """
    return person_graph.clusters(open_archive(spark, location)["site_associations"])


PERSON_CLUSTERS_SQL = f"""
    WITH RECURSIVE neighbours AS MATERIALIZED {_NEIGHBOURS},
    reached(origin, icn) AS (
        SELECT DISTINCT icn, icn FROM site_associations WHERE icn IS NOT NULL
        UNION
        SELECT origin, neighbour FROM reached JOIN neighbours USING (icn) WHERE origin < neighbour)
    SELECT icn, min(origin) AS cluster_icn, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
    FROM reached GROUP BY icn"""


def merged_person_survivors(spark: SparkSession, location: str) -> DataFrame:
    """Resolve each merged person to the surviving ICN at the end of their merge chain.

    Their records now belong to that ICN. Chains that enter a cycle are flagged and have no survivor.
    """
    return person_graph.resolve_merge_survivors(
        open_archive(spark, location)["site_associations"]
    )


MERGE_SURVIVORS_SQL = f"""
    WITH RECURSIVE links AS (
        SELECT icn, site_sid, site_identifier, count(*) FILTER ({sql.IS_ACTIVE}) > 0 AS is_current,
            count(*) FILTER (active_code = 'M') > 0 AS is_merged
        FROM {sql.latest_versions(_IS_LINKABLE)} GROUP BY ALL),
    successors AS MATERIALIZED (
        SELECT old.icn, min(new.icn) AS successor_icn
        FROM links old JOIN links new USING (site_sid, site_identifier)
        WHERE old.is_merged AND NOT old.is_current AND new.is_current AND new.icn <> old.icn
        GROUP BY old.icn),
    walks(icn, last_icn, passed) AS (
        SELECT icn, successor_icn, [icn] FROM successors
        UNION ALL
        SELECT walks.icn, successor_icn, list_append(passed, last_icn)
        FROM walks JOIN successors ON successors.icn = last_icn
        WHERE NOT list_contains(passed, last_icn))
    SELECT icn, successor_icn, last_icn AS survivor_icn, len(passed)::INTEGER AS hop_count,
        last_icn IS NULL AS ends_in_ring
    FROM successors
    LEFT JOIN (FROM walks WHERE last_icn NOT IN (SELECT icn FROM successors)) USING (icn)"""


def pow_gap_alias_distance(spark: SparkSession, location: str) -> DataFrame:
    """Find the nearest ICN in the disability table for each POW-flagged person missing from it.

    Such a person may already be in the table under a different ICN.
    """
    archive = open_archive(spark, location)
    return person_graph.compute_alias_distances(
        archive["site_associations"], archive[DISABILITY]
    )


ALIAS_DISTANCES_SQL = f"""
    WITH RECURSIVE neighbours AS MATERIALIZED {_NEIGHBOURS},
    nearest(icn, alias_icn, hop_count) USING KEY (icn) AS (
        SELECT DISTINCT icn, icn, 0 FROM disability_staging WHERE icn IS NOT NULL
        UNION ALL
        SELECT neighbour, min(alias_icn), min(hop_count) + 1
        FROM nearest JOIN neighbours USING (icn)
        WHERE neighbour NOT IN (SELECT icn FROM recurring.nearest) GROUP BY neighbour)
    SELECT icn, alias_icn, hop_count
    FROM (SELECT DISTINCT icn FROM site_associations WHERE pow_flag = 'Y' AND icn IS NOT NULL)
    LEFT JOIN nearest USING (icn) WHERE hop_count IS DISTINCT FROM 0"""
