"""Diagnostic queries for the caregiver table and the lifecycle of care cases."""

from pyspark.sql import DataFrame, SparkSession

from musterroll.jobs import caregiver as caregiver_job
from musterroll.jobs.history import last_watermark
from musterroll.jobs.workspace import CAREGIVER
from musterroll.plans import caregiver_reports as reports
from musterroll.plans import caregivers, edipi
from musterroll.queries import shared_sql as sql
from musterroll.queries.replay import open_archive

_PERSONS_WITH_EDIPI = f"""(
    SELECT icn FROM {sql.EDIPI_OWNERS} WHERE edipi IS NOT NULL AND icn IS NOT NULL)"""


def caregiver_feed_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Count each feed file's usable rows, and its dropped rows by reason.

    The counts sum to the file's row count, so they can be reconciled with the sender's total.
    """
    archive = open_archive(spark, location)
    feed = archive["caregiver_feed"]
    log = archive["site_associations"]
    return reports.reconcile_feed(feed, log, archive.rules)


FEED_RECONCILIATION_SQL = f"""
    WITH fates AS (
        SELECT file_path,
            CASE WHEN ({sql.IS_PRIMARY}) IS NOT TRUE THEN 'not_primary'
                WHEN {sql.IS_ELIGIBLE} IS NOT TRUE THEN 'not_eligible'
                WHEN icn IS NULL OR icn NOT IN {_PERSONS_WITH_EDIPI} THEN 'no_edipi'
                WHEN coalesce(created_date, '-infinity') < max(created_date)
                    FILTER ({sql.IS_PRIMARY} AND {sql.IS_ELIGIBLE}) OVER (PARTITION BY icn)
                    THEN 'superseded'
                ELSE 'usable' END AS fate
        FROM {sql.FEED})
    SELECT file_path, count(*) AS row_count, count(*) FILTER (fate = 'not_primary') AS not_primary,
        count(*) FILTER (fate = 'not_eligible') AS not_eligible,
        count(*) FILTER (fate = 'no_edipi') AS no_edipi,
        count(*) FILTER (fate = 'superseded') AS superseded,
        count(*) FILTER (fate = 'usable') AS usable
    FROM fates GROUP BY file_path"""


def caregiver_merge_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Find EDIPIs shared by multiple pending updates, and flag those that block the merge.

    Run it before the caregiver job to see what will be quarantined or inserted twice.
    """
    archive = open_archive(spark, location)
    folder = archive.caregiver_folder()
    rules = archive.rules
    watermark = last_watermark(
        archive["run_history"], caregiver_job.JOB, rules.caregiver_start_ms
    )
    records = caregivers.eligible_records(folder.read(folder.backlog(watermark)), rules)
    updates = caregivers.updates(
        records, edipi.get_owners(archive["site_associations"], rules)
    )
    return reports.find_merge_conflicts(updates, archive[CAREGIVER])


MERGE_CONFLICTS_SQL = f"""
    SELECT edipi, count(*) AS update_count, count(DISTINCT icn) AS caregiver_count,
        (SELECT count(*) FROM caregiver_staging old WHERE old.edipi = new.edipi) AS stored_rows,
        EXISTS (FROM caregiver_staging old WHERE old.edipi = new.edipi) AS blocks_merge
    FROM {sql.caregiver_updates(sql.in_feed_file_after(sql.CAREGIVER_WATERMARK))} new
    WHERE edipi IS NOT NULL GROUP BY edipi HAVING count(*) > 1"""


def caregivers_without_edipi(spark: SparkSession, location: str) -> DataFrame:
    """Find eligible caregivers with no match in the EDIPI lookup, with the reason.

    The job silently drops them, so they are never sent to the partner.
    """
    archive = open_archive(spark, location)
    feed = archive["caregiver_feed"]
    log = archive["site_associations"]
    return reports.find_caregivers_without_edipi(feed, log, archive.rules)


CAREGIVERS_WITHOUT_EDIPI_SQL = f"""
    SELECT icn,
        CASE WHEN regexp_full_match(icn, '[0-9]{{10}}') IS NOT TRUE THEN 'malformed_icn'
            WHEN (icn IN (SELECT icn FROM site_associations)) IS NOT TRUE THEN 'unknown_person'
            WHEN icn IN (
                SELECT icn FROM site_associations WHERE {sql.IS_EDIPI_REPORT} AND edipi IS NOT NULL
            ) THEN 'edipi_taken'
            ELSE 'no_edipi' END AS reason,
        count(*) AS row_count, max(created_date) AS last_created
    FROM {sql.FEED} ANTI JOIN {_PERSONS_WITH_EDIPI} USING (icn)
    WHERE {sql.IS_PRIMARY} AND {sql.IS_ELIGIBLE} GROUP BY icn"""


def caregiver_missed_revocations(spark: SparkSession, location: str) -> DataFrame:
    """Find cases whose revocation is never propagated to the caregiver table.

    The partner may still be treating these caregivers as eligible.
    """
    archive = open_archive(spark, location)
    return reports.find_missed_revocations(
        archive["caregiver_feed"], archive[CAREGIVER], archive.rules
    )


MISSED_REVOCATIONS_SQL = f"""
    WITH cases AS (
        FROM {sql.FEED} WHERE {sql.IS_PRIMARY} AND icn IS NOT NULL AND created_date IS NOT NULL),
    eligible AS (
        SELECT icn, veteran_icn, max(created_date) AS last_eligible_at
        FROM cases WHERE {sql.IS_ELIGIBLE} GROUP BY ALL),
    ended AS (
        FROM cases WHERE {sql.IS_ELIGIBLE} IS NOT TRUE
        QUALIFY row_number() OVER (
            PARTITION BY icn, veteran_icn
            ORDER BY created_date DESC, benefits_end_date DESC, caregiver_status DESC NULLS LAST
        ) = 1)
    SELECT eligible.*, created_date AS ended_at, caregiver_status AS ended_status,
        benefits_end_date AS ended_on,
        EXISTS (FROM caregiver_staging old WHERE old.icn = eligible.icn AND status = 'Approved')
            AS stored_as_approved
    FROM eligible JOIN ended
        ON ended.icn = eligible.icn AND ended.veteran_icn IS NOT DISTINCT FROM eligible.veteran_icn
    WHERE created_date > last_eligible_at"""


def caregiver_edipi_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Return each caregiver record's EDIPI as of its creation, alongside the latest EDIPI.

    Where the two differ, the record's key depends on when the job ran.
    """
    archive = open_archive(spark, location)
    feed = archive["caregiver_feed"]
    log = archive["site_associations"]
    return reports.get_edipi_as_of(feed, log, archive.rules)


EDIPI_AS_OF_SQL = f"""
    WITH records AS (
        SELECT DISTINCT icn, created_date FROM {sql.FEED}
        WHERE icn IS NOT NULL AND created_date IS NOT NULL),
    reports AS (
        SELECT icn, ingested_at, max(edipi) AS edipi FROM site_associations
        WHERE {sql.IS_EDIPI_REPORT} AND edipi IS NOT NULL AND ingested_at IS NOT NULL GROUP BY ALL),
    newest AS (SELECT icn, arg_max(edipi, ingested_at) AS latest_edipi FROM reports GROUP BY icn)
    SELECT records.icn, created_date, edipi, ingested_at AS known_at, latest_edipi
    FROM records
    ASOF LEFT JOIN reports ON reports.icn = records.icn AND ingested_at <= created_date
    LEFT JOIN newest ON newest.icn = records.icn"""


def caregiver_eligibility_spells(spark: SparkSession, location: str) -> DataFrame:
    """Merge each caregiver's benefit periods, across all veterans, into continuous intervals.

    The caregiver table shows one case at a time; this shows how long a caregiver has been covered.
    """
    archive = open_archive(spark, location)
    roster = archive["caregiver_roster"]
    feed = archive["caregiver_feed"]
    return reports.compute_eligibility_spells(roster, feed, archive.rules)


ELIGIBILITY_SPELLS_SQL = f"""
    WITH newest AS (
        FROM (FROM {sql.FEED} UNION ALL BY NAME FROM {sql.ROSTER}) WHERE icn IS NOT NULL
        QUALIFY {sql.is_latest("icn, veteran_icn", "created_date")}),
    covered AS (
        SELECT icn, veteran_icn, unnest(generate_series(
            dispositioned_date, least(benefits_end_date, DATE '2024-04-01'), INTERVAL 1 DAY
        ))::DATE AS covered_day
        FROM newest WHERE caregiver_status IS DISTINCT FROM 'Denied'),
    numbered AS (
        SELECT *, covered_day - dense_rank() OVER (PARTITION BY icn ORDER BY covered_day)::INTEGER
            AS spell
        FROM covered)
    SELECT icn, min(covered_day) AS spell_start, max(covered_day) AS spell_end,
        count(DISTINCT covered_day)::INTEGER AS day_count,
        count(DISTINCT [veteran_icn]) AS case_count
    FROM numbered GROUP BY icn, spell"""


def caregiver_status_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Count care case status transitions, with the mean time spent in the previous status.

    This shows how long decisions take and exposes invalid transitions.
    """
    return reports.summarize_status_transitions(
        open_archive(spark, location)["caregiver_feed"]
    )


STATUS_TRANSITIONS_SQL = f"""
    WITH moments AS (
        SELECT icn, veteran_icn, created_date, max(caregiver_status) AS status FROM {sql.FEED}
        WHERE icn IS NOT NULL AND veteran_icn IS NOT NULL AND caregiver_status IS NOT NULL
            AND created_date IS NOT NULL
        GROUP BY ALL),
    starts AS (
        FROM moments QUALIFY status IS DISTINCT FROM
            lag(status) OVER (PARTITION BY icn, veteran_icn ORDER BY created_date)),
    stays AS (
        SELECT icn, veteran_icn, lag(status) OVER in_order AS from_status, status AS to_status,
            epoch_us(created_date) - epoch_us(lag(created_date) OVER in_order) AS stay
        FROM starts WINDOW in_order AS (PARTITION BY icn, veteran_icn ORDER BY created_date))
    SELECT from_status, to_status, count(*) AS transition_count,
        count(DISTINCT (icn, veteran_icn)) AS case_count, avg(stay) / 86400e6 AS mean_days
    FROM stays WHERE from_status IS NOT NULL GROUP BY ALL"""


def veteran_care_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Return the caregiver count and disability rating of each veteran with eligible caregivers.

    Joining the caregiver and disability programmes exposes veterans in care who have no
    disability record.
    """
    archive = open_archive(spark, location)
    tables = ("caregiver_roster", "caregiver_feed", "disability_staging")
    return reports.summarize_veteran_coverage(
        *(archive[name] for name in tables), archive.rules
    )


VETERAN_COVERAGE_SQL = f"""
    WITH newest AS (
        FROM (FROM {sql.FEED} UNION ALL BY NAME FROM {sql.ROSTER})
        WHERE icn IS NOT NULL AND veteran_icn IS NOT NULL
        QUALIFY {sql.is_latest("icn, veteran_icn", "created_date")}),
    ratings AS (
        SELECT icn AS rated_icn, sc_combined_disability_percentage FROM disability_staging
        QUALIFY {sql.is_latest("icn", "sdp_event_created_timestamp")})
    SELECT veteran_icn, count(DISTINCT icn) AS caregiver_count,
        count(DISTINCT icn) FILTER ({sql.IS_PRIMARY}) AS primary_count,
        count(rated_icn) > 0 AS has_disability_record,
        max(sc_combined_disability_percentage) AS percentage
    FROM newest LEFT JOIN ratings ON rated_icn = veteran_icn
    WHERE {sql.IS_ELIGIBLE} GROUP BY veteran_icn"""
