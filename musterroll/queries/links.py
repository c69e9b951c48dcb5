"""Queries on the links between persons and their site identifiers."""

from pyspark.sql import DataFrame, SparkSession

from musterroll.jobs import maintenance, summaries
from musterroll.plans import edipi, links
from musterroll.queries import shared_sql as sql
from musterroll.queries.replay import open_archive, create_workspace
from musterroll.sources.archive import Archive


def _get_identity_links(archive: Archive) -> DataFrame:
    return links.current_links(
        links.filter_identity_sites(archive["site_associations"], archive.rules)
    )


def current_links(spark: SparkSession, location: str) -> DataFrame:
    """Return every link whose latest version is active, with its institution code.

    The result covers all sites and includes ambiguous links, so start here when tracing a person.
    """
    archive = open_archive(spark, location)
    current_df = links.current_links(archive["site_associations"])
    return links.with_institution(current_df, archive["institutions"])


CURRENT_LINKS_SQL = f"SELECT * EXCLUDE (ambiguous) FROM {sql.current_links()}"


def last_active_links(spark: SparkSession, location: str) -> DataFrame:
    """Return when each link was last active and whether a delete or merge has superseded it.

    The links that are no longer current are those that would be incorrectly retained by filtering
    for active rows before selecting the latest version.
    """
    return links.get_last_active_links(
        open_archive(spark, location)["site_associations"]
    )


LAST_ACTIVE_LINKS_SQL = f"""
    SELECT icn, site_sid, site_identifier, max(modified_at) FILTER ({sql.IS_ACTIVE}) AS last_active_at,
        max(modified_at) AS last_modified,
        last_active_at IS NOT DISTINCT FROM last_modified AS still_current
    FROM site_associations GROUP BY icn, site_sid, site_identifier
    HAVING count(*) FILTER ({sql.IS_ACTIVE}) > 0"""


def persons_with_many_identifiers(spark: SparkSession, location: str) -> DataFrame:
    """Find persons with multiple identifiers at the same identity site.

    These identifiers are excluded from the identity table until the conflict is resolved.
    """
    return links.find_persons_with_many_identifiers(
        _get_identity_links(open_archive(spark, location))
    )


PERSONS_WITH_MANY_IDENTIFIERS_SQL = f"""
    SELECT icn, site_sid, count(*) AS link_count, max(last_modified) AS last_modified
    FROM {sql.current_links(sql.AT_IDENTITY_SITES)} GROUP BY ALL HAVING count(*) > 1"""


def identifiers_with_many_persons(spark: SparkSession, location: str) -> DataFrame:
    """Find identifiers at the identity sites that are shared by multiple persons.

    They are either placeholder values or a sign that one individual has multiple ICNs.
    """
    return links.find_identifiers_with_many_persons(
        _get_identity_links(open_archive(spark, location))
    )


IDENTIFIERS_WITH_MANY_PERSONS_SQL = f"""
    SELECT site_sid, site_identifier, count(*) AS link_count, min(icn) AS min_icn,
        max(icn) AS max_icn
    FROM {sql.current_links(sql.AT_IDENTITY_SITES)} GROUP BY ALL HAVING count(*) > 1"""


def unambiguous_links(spark: SparkSession, location: str) -> DataFrame:
    """Return the current identity-site links that map person to identifier one-to-one.

    Only these are safe to load into the identity table.
    """
    archive = open_archive(spark, location)
    unambiguous_df = links.filter_unambiguous(_get_identity_links(archive))
    return links.with_institution(unambiguous_df, archive["institutions"])


UNAMBIGUOUS_LINKS_SQL = f"""
    SELECT * EXCLUDE (ambiguous) FROM {sql.current_links(sql.AT_IDENTITY_SITES)}
    WHERE NOT ambiguous"""


def person_crosswalk(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per person with their current identifiers at all sites.

    This supports lookups for local sites, which have no column in the identity table.
    """
    return links.build_crosswalk(open_archive(spark, location)["site_associations"])


PERSON_CROSSWALK_SQL = f"""
    SELECT icn, count(*) AS link_count, count(DISTINCT site_sid) AS site_count,
        string_agg(site_sid || '=' || site_identifier, '|' ORDER BY site_sid, site_identifier)
            AS identifiers,
        max(last_modified) AS last_modified
    FROM {sql.current_links()}
    WHERE icn IS NOT NULL AND site_sid IS NOT NULL AND site_identifier IS NOT NULL
    GROUP BY icn"""


def association_log_compaction(spark: SparkSession, location: str) -> DataFrame:
    """Compact the log to each link's latest versions and return the newly written table.

    Rebuilds and gap checks produce the same results from the compacted log as from the full log.
    """
    return summaries.compact_log(
        create_workspace(spark, location, ["site_associations"])
    )


ASSOCIATION_LOG_COMPACTION_SQL = f"""
    SELECT icn, site_sid, site_identifier, active_code, op_code, pow_flag, edipi, modified_at,
        max(ingested_at) AS ingested_at, count(*) AS delivery_count
    FROM {sql.latest_versions()} GROUP BY ALL"""


def link_validity_intervals(spark: SparkSession, location: str) -> DataFrame:
    """Write each link's active and inactive intervals to a history table and return it.

    A point-in-time query then needs only a range filter.
    """
    return maintenance.write_link_history(
        create_workspace(spark, location, ["site_associations"])
    )


LINK_VALIDITY_INTERVALS_SQL = f"""
    WITH moments AS (
        SELECT icn, site_sid, site_identifier, modified_at,
            count(*) FILTER ({sql.IS_ACTIVE}) > 0 AS is_active
        FROM site_associations WHERE modified_at IS NOT NULL GROUP BY ALL),
    numbered AS (
        SELECT *,
            row_number() OVER (PARTITION BY icn, site_sid, site_identifier ORDER BY modified_at)
            - row_number() OVER (
                PARTITION BY icn, site_sid, site_identifier, is_active ORDER BY modified_at) AS run
        FROM moments),
    runs AS (
        SELECT icn, site_sid, site_identifier, is_active, min(modified_at) AS valid_from,
            count(*) AS version_count
        FROM numbered GROUP BY icn, site_sid, site_identifier, is_active, run)
    SELECT icn, site_sid, site_identifier, valid_from,
        lead(valid_from) OVER (PARTITION BY icn, site_sid, site_identifier ORDER BY valid_from)
            AS valid_to,
        is_active, version_count
    FROM runs"""


def site_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Count current, ambiguous and incomplete links per site and overall.

    This shows which source systems have the most data quality issues. The total counts each person
    once, so the person count is not additive across sites.
    """
    archive = open_archive(spark, location)
    return links.summarize_site_quality(
        archive["site_associations"], archive["institutions"]
    )


SITE_QUALITY_REPORT_SQL = f"""
    WITH facts AS (
        SELECT 'row' AS kind, site_sid FROM site_associations
        UNION ALL BY NAME
        SELECT DISTINCT 'link' AS kind, icn, site_sid, site_identifier FROM site_associations
        UNION ALL BY NAME
        SELECT 'current' AS kind, * EXCLUDE (institution_code) FROM {sql.current_links()}),
    counts AS (
        SELECT grouping(site_sid) = 1 AS is_total, site_sid,
            count(*) FILTER (kind = 'row') AS row_count,
            count(*) FILTER (kind = 'link') AS link_count,
            count(*) FILTER (kind = 'current') AS current_links,
            count(*) FILTER (ambiguous) AS ambiguous_links,
            count(*) FILTER (
                kind = 'current' AND (icn IS NULL OR site_sid IS NULL OR site_identifier IS NULL)
            ) AS incomplete_links,
            count(DISTINCT icn) FILTER (kind = 'current') AS person_count
        FROM facts GROUP BY ROLLUP (site_sid))
    SELECT is_total, site_sid, institution_code, counts.* EXCLUDE (is_total, site_sid)
    FROM counts LEFT JOIN institutions USING (site_sid)"""


def edipi_owner_ranking(spark: SparkSession, location: str) -> DataFrame:
    """Rank the persons reported for each EDIPI by their latest ingestion time.

    The caregiver table takes its keys from the rank 1 rows; the others are former owners.
    """
    archive = open_archive(spark, location)
    return edipi.rank_owners(archive["site_associations"], archive.rules)


EDIPI_OWNER_RANKING_SQL = f"""
    SELECT edipi, icn, max(ingested_at) AS last_ingested_at,
        rank() OVER (PARTITION BY edipi ORDER BY max(ingested_at) DESC NULLS LAST)::INTEGER
            AS owner_rank
    FROM site_associations WHERE {sql.IS_EDIPI_REPORT} GROUP BY edipi, icn"""


def edipi_source_disagreement(spark: SparkSession, location: str) -> DataFrame:
    """Find persons whose EDIPIs differ between the caregiver lookup and the identity table.

    Their caregiver and disability rows can end up under different keys.
    """
    archive = open_archive(spark, location)
    owners_df = edipi.get_owners(archive["site_associations"], archive.rules)
    return edipi.find_source_mismatches(owners_df, archive["identity_correlations"])


EDIPI_SOURCE_DISAGREEMENT_SQL = f"""
    WITH claims AS (
        FROM (
            SELECT icn, edipi, 'lookup' AS found_in FROM {sql.EDIPI_OWNERS}
            UNION SELECT icn, edipi, 'identity' FROM identity_correlations)
        WHERE icn IS NOT NULL AND edipi IS NOT NULL),
    lone AS (FROM claims QUALIFY count(*) OVER (PARTITION BY icn, edipi) = 1)
    SELECT lone.icn, lone.edipi, lone.found_in, count(other.edipi) AS other_count,
        min(other.edipi) AS other_edipi
    FROM lone LEFT JOIN claims other ON other.icn = lone.icn AND other.found_in <> lone.found_in
    GROUP BY ALL"""
