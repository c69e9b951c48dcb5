"""Queries across the stored tables: the gap check, partner extracts and an end-to-end run."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from musterroll.jobs import all_jobs, extract, gap_check
from musterroll.jobs.workspace import CAREGIVER, DISABILITY, IDENTITY
from musterroll.plans import edipi, eligibility, pow_gap
from musterroll.plans.key_audit import audit_keys
from musterroll.queries import shared_sql as sql
from musterroll.queries.caregivers import REBUILT_CAREGIVERS_SQL
from musterroll.queries.disability import rebuilt_table_sql
from musterroll.queries.replay import open_archive, create_workspace

# Merge and lookup keys for each stored table.
_KEY_COLUMNS = {
    IDENTITY: ("icn", "participant_id", "edipi", "profile_id"),
    CAREGIVER: ("edipi", "icn"),
    DISABILITY: ("edipi", "icn"),
}

_FLAGGED_ROWS = (
    f"(FROM {sql.latest_versions()} WHERE {sql.IS_ACTIVE} AND pow_flag = 'Y')"
)


def pow_gap_check_job(spark: SparkSession, location: str) -> DataFrame:
    """Count records flagged as former prisoners of war (POWs) missing from the disability table.

    This is the quarterly check. Use the non-strict count: the strict count is 0 whenever the table
    contains a null ICN.
    """
    workspace = create_workspace(
        spark, location, ["site_associations"], [IDENTITY, DISABILITY]
    )
    return gap_check.run(workspace)


def _gap_counts_sql(identity_table: str, disability_table: str) -> str:
    return f"""
        SELECT count(*) AS flagged_rows, count(*) FILTER (missing) AS missing_rows,
            count(DISTINCT icn) FILTER (missing) AS missing_persons,
            count(*) FILTER (icn NOT IN (SELECT icn FROM {disability_table})) AS missing_rows_strict
        FROM (
            SELECT icn,
                NOT EXISTS (FROM {disability_table} listed WHERE listed.icn = flagged.icn) AS missing
            FROM {_FLAGGED_ROWS} flagged LEFT JOIN {identity_table} USING (icn))"""


POW_GAP_COUNTS_SQL = _gap_counts_sql(IDENTITY, DISABILITY)


def pow_gap_persons(spark: SparkSession, location: str) -> DataFrame:
    """List former POWs missing from the disability table, with identifiers and a likely cause.

    Provides person-level detail for following up on the quarterly count.
    """
    archive = open_archive(spark, location)
    return pow_gap.find_missing_persons(
        archive["site_associations"], archive[IDENTITY], archive[DISABILITY]
    )


POW_GAP_PERSONS_SQL = f"""
    SELECT flagged.icn, count(DISTINCT (site_sid, site_identifier)) AS flagged_links,
        max(modified_at) AS last_modified, min(known.participant_id) AS participant_id,
        min(known.edipi) AS edipi,
        CASE WHEN count(known.icn) = 0 THEN 'no_identity'
            WHEN count(known.participant_id) = 0 THEN 'no_participant_id' ELSE 'not_loaded' END
            AS reason
    FROM {_FLAGGED_ROWS} flagged ANTI JOIN disability_staging USING (icn)
    LEFT JOIN identity_correlations known ON known.icn = flagged.icn
    WHERE flagged.icn IS NOT NULL GROUP BY flagged.icn"""


def changed_rows_extract_job(spark: SparkSession, location: str) -> DataFrame:
    """Extract the caregiver and disability rows created since a cutoff time for the partner.

    Each table's extract is written separately; they are unioned here only for display.
    """
    return extract.run(
        create_workspace(spark, location, stored=[CAREGIVER, DISABILITY])
    )


def _extract_sql(caregiver_table: str, disability_table: str) -> str:
    return f"""
        SELECT * FROM (
            SELECT 'disability' AS source_table, * FROM {disability_table}
            UNION ALL BY NAME
            SELECT 'caregiver' AS source_table, * REPLACE (
                sc_combined_disability_percentage::VARCHAR AS sc_combined_disability_percentage,
                status_begin_date::VARCHAR AS status_begin_date,
                status_termination_date::VARCHAR AS status_termination_date)
            FROM {caregiver_table})
        WHERE sdp_event_created_timestamp >= TIMESTAMP '2023-11-30'"""


CHANGED_ROWS_SQL = _extract_sql(CAREGIVER, DISABILITY)


def eligibility_by_edipi(spark: SparkSession, location: str) -> DataFrame:
    """Combine the caregiver and disability tables into one row per EDIPI.

    Lets the partner check eligibility in a single lookup, and exposes EDIPIs that map to multiple
    persons.
    """
    archive = open_archive(spark, location)
    return eligibility.summarize_by_edipi(
        archive[CAREGIVER], archive[DISABILITY], archive.rules
    )


ELIGIBILITY_BY_EDIPI_SQL = f"""
    WITH caring AS (
        FROM caregiver_staging QUALIFY {sql.is_latest("edipi", "sdp_event_created_timestamp")}),
    rated AS (
        FROM disability_staging QUALIFY {sql.is_latest("edipi", "sdp_event_created_timestamp")}),
    best AS (
        FROM rated QUALIFY row_number() OVER (
            PARTITION BY edipi ORDER BY sc_combined_disability_percentage DESC, pt_indicator DESC
        ) = 1),
    everyone AS (
        SELECT edipi, count(DISTINCT icn) AS person_count,
            max(sdp_event_created_timestamp) AS last_event_at
        FROM (
            SELECT edipi, icn, sdp_event_created_timestamp FROM caring
            UNION ALL SELECT edipi, icn, sdp_event_created_timestamp FROM rated)
        WHERE edipi IS NOT NULL GROUP BY edipi)
    SELECT everyone.edipi,
        EXISTS (
            FROM caring WHERE caring.edipi = everyone.edipi AND (
                status IN ('Approved', 'Pending Revocation/Discharge')
                OR coalesce(caring.status_termination_date >= DATE '2024-04-01', true))
        ) AS is_caregiver,
        best.edipi IS NOT NULL AS has_disability_record,
        sc_combined_disability_percentage AS percentage, pt_indicator, person_count, last_event_at
    FROM everyone LEFT JOIN best ON best.edipi = everyone.edipi"""


def stored_key_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count nulls, duplicates and conflicts in the key columns of the three stored tables.

    These keys are not enforced, and a duplicate key causes fan-out in every join on it.
    """
    archive = open_archive(spark, location)
    audits = (
        audit_keys(archive[table], table, keys) for table, keys in _KEY_COLUMNS.items()
    )
    return reduce(DataFrame.unionByName, audits)


STORED_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS column_name,
        (SELECT count(*) FROM {table}) AS row_count,
        (SELECT count(*) FROM {table} WHERE {key} IS NULL) AS null_rows,
        count(*) AS distinct_keys, count(*) FILTER (uses > 1) AS repeated_keys,
        count(*) FILTER (variants > 1) AS conflicting_keys,
        coalesce(max(uses), 0) AS max_rows_per_key
    FROM (
        SELECT count(*) AS uses, count(DISTINCT whole_row) AS variants
        FROM {table} whole_row WHERE {key} IS NOT NULL GROUP BY {key})"""
    for table, keys in _KEY_COLUMNS.items()
    for key in keys
)


def stale_edipis(spark: SparkSession, location: str) -> DataFrame:
    """Find stored eligibility rows whose EDIPI no longer maps to the same person.

    The partner would match such a row to the wrong person, or fail to match it.
    """
    archive = open_archive(spark, location)
    owners = edipi.get_owners(archive["site_associations"], archive.rules)
    stale_caregiver_pairs, stale_disability_pairs = (
        edipi.find_stale_pairs(archive[table], source).select(
            lit(table).alias("table_name"), "*"
        )
        for table, source in {CAREGIVER: owners, DISABILITY: archive[IDENTITY]}.items()
    )
    return stale_caregiver_pairs.unionByName(stale_disability_pairs)


STALE_EDIPIS_SQL = " UNION ALL ".join(
    f"""(
    WITH source AS (FROM {source})
    SELECT '{table}' AS table_name, edipi, icn, count(*) AS stored_rows,
        (SELECT min(icn) FROM source WHERE source.edipi = old.edipi) AS current_owner,
        (SELECT min(edipi) FROM source WHERE source.icn = old.icn) AS current_edipi
    FROM {table} old ANTI JOIN source USING (edipi, icn)
    WHERE edipi IS NOT NULL AND icn IS NOT NULL GROUP BY edipi, icn)"""
    for table, source in {CAREGIVER: sql.EDIPI_OWNERS, DISABILITY: IDENTITY}.items()
)


def all_jobs_entry_point(spark: SparkSession, location: str) -> DataFrame:
    """Run all five jobs against an empty warehouse and return the size of each output.

    Exercises a full set of deliveries end to end, from the first check to the extract.
    """
    inputs = [
        "site_associations",
        "institutions",
        "caregiver_roster",
        "caregiver_feed",
        "disability_roster",
        "rating_lines",
        "disability_monthly",
    ]
    return all_jobs.run(create_workspace(spark, location, inputs))


OUTPUT_SIZES_SQL = f"""
    WITH identities AS MATERIALIZED {sql.identity_table()},
    carers AS MATERIALIZED ({REBUILT_CAREGIVERS_SQL}),
    disabled AS MATERIALIZED {rebuilt_table_sql("identities")}
    SELECT 'identity' AS output_name, count(*) AS row_count, count(DISTINCT icn) AS person_count
    FROM identities
    UNION ALL SELECT 'caregiver', count(*), count(DISTINCT icn) FROM carers
    UNION ALL SELECT 'disability', count(*), count(DISTINCT icn) FROM disabled
    UNION ALL SELECT 'pow_gap', missing_rows, missing_persons
    FROM ({_gap_counts_sql("identities", "disabled")})
    UNION ALL SELECT 'extract', count(*), count(DISTINCT icn)
    FROM ({_extract_sql("carers", "disabled")})"""
