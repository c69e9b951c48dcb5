"""Queries that read the caregiver feed and build or update the caregiver table."""

from pyspark.sql import DataFrame, SparkSession

from musterroll.jobs import caregiver as caregiver_job
from musterroll.jobs import extract
from musterroll.jobs.drill import simulate_restarts
from musterroll.jobs.workspace import CAREGIVER, Workspace
from musterroll.plans import caregivers, edipi
from musterroll.queries import shared_sql as sql
from musterroll.queries.replay import open_archive, create_workspace

_INPUTS = ("site_associations", "caregiver_feed")
_STORED_TABLES = (CAREGIVER, caregiver_job.HISTORY)


def caregiver_feed_read(spark: SparkSession, location: str) -> DataFrame:
    """Read eligible primary caregivers from the feed's CSV files, mapped to the table's columns.

    Shows the caregiver job's input before deduplication and lookups.
    """
    workspace = create_workspace(spark, location, ["caregiver_feed"])
    records = caregivers.eligible_records(
        workspace.caregiver_feed().read(), workspace.rules
    )
    return caregivers.stage_records(records)


STAGED_FEED_SQL = f"""
    SELECT icn, veteran_icn, 'CG' AS batch_cd, NULL::INTEGER AS sc_combined_disability_percentage,
        NULL::VARCHAR AS pt_indicator, NULL::VARCHAR AS individual_unemployability,
        NULL::VARCHAR AS status_last_update, dispositioned_date AS status_begin_date,
        benefits_end_date AS status_termination_date, caregiver_status AS status,
        created_date AS event_created_date
    FROM {sql.FEED} WHERE contains(file_path, 'csv') AND {sql.IS_PRIMARY} AND {sql.IS_ELIGIBLE}"""


def caregiver_latest_per_pair(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest eligible records per caregiver-veteran pair, with duplicate counts.

    These are the rows that the run history counts as deduplicated. Distinct records with the same
    timestamp are all retained.
    """
    archive = open_archive(spark, location)
    records = caregivers.eligible_records(archive["caregiver_feed"], archive.rules)
    return caregivers.get_latest_per_case(records)


LATEST_PER_PAIR_SQL = f"""
    SELECT icn, veteran_icn, caregiver_status AS status, dispositioned_date AS status_begin_date,
        benefits_end_date AS status_termination_date, created_date AS event_created_date,
        count(*) AS copy_count
    FROM (
        FROM {sql.FEED} WHERE {sql.IS_PRIMARY} AND {sql.IS_ELIGIBLE}
        QUALIFY {sql.is_latest("icn, veteran_icn", "created_date")})
    GROUP BY ALL"""


def caregiver_updates(spark: SparkSession, location: str) -> DataFrame:
    """Build upsert rows from the full feed: each caregiver's latest records, keyed by EDIPI.

    Caregivers without an EDIPI are dropped, and ties produce conflicting updates.
    """
    archive = open_archive(spark, location)
    records = caregivers.eligible_records(archive["caregiver_feed"], archive.rules)
    return caregivers.updates(
        records, edipi.get_owners(archive["site_associations"], archive.rules)
    )


CAREGIVER_UPDATES_SQL = f"SELECT * FROM {sql.caregiver_updates()}"


def caregiver_initial_load(spark: SparkSession, location: str) -> DataFrame:
    """Run the initial load of the caregiver table from the roster.

    Unlike the feed, the roster contributes secondary and general caregivers too.
    """
    inputs = ["site_associations", "caregiver_roster"]
    return caregiver_job.load_roster(create_workspace(spark, location, inputs))


INITIAL_CAREGIVERS_SQL = f"""
    SELECT {sql.CAREGIVER_COLUMNS} FROM {sql.ROSTER} JOIN {sql.EDIPI_OWNERS} USING (icn)
    WHERE {sql.IS_ELIGIBLE}"""


def caregiver_rebuild_job(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the caregiver table from the roster and all feed files since the roster date.

    The caregiver job does this when the table does not exist.
    """
    inputs = [*_INPUTS, "caregiver_roster"]
    return caregiver_job.run(
        create_workspace(spark, location, inputs, [caregiver_job.HISTORY])
    )


REBUILT_CAREGIVERS_SQL = "SELECT * FROM " + sql.upsert(
    f"({INITIAL_CAREGIVERS_SQL})",
    sql.caregiver_updates(sql.in_feed_file_after(sql.CAREGIVER_START_MS)),
)


def caregiver_update_job(spark: SparkSession, location: str) -> DataFrame:
    """Upsert newly landed feed files into the stored caregiver table and return the result.

    This is the daily run. An update overwrites the existing row even if that row is newer, and
    conflicting updates are quarantined.
    """
    return caregiver_job.run(create_workspace(spark, location, _INPUTS, _STORED_TABLES))


def caregiver_update_restart(spark: SparkSession, location: str) -> DataFrame:
    """Return the caregiver table after an update that is interrupted twice and restarted.

    The result should match an uninterrupted update. Merging a file twice would duplicate its rows
    that have no EDIPI.
    """
    workspace = create_workspace(spark, location, _INPUTS, _STORED_TABLES)
    return simulate_restarts(workspace, caregiver_job.run, *_STORED_TABLES)


_IN_PENDING_FILE = sql.in_feed_file_after(sql.CAREGIVER_WATERMARK)
_PENDING_UPDATES = sql.caregiver_updates(_IN_PENDING_FILE)

UPDATED_CAREGIVERS_SQL = f"SELECT * FROM {sql.upsert(CAREGIVER, _PENDING_UPDATES)}"


def _run_update_from_parsed_feed(
    spark: SparkSession, location: str, *inputs: str, **options: bool
) -> Workspace:
    """Run one update and return its workspace, for queries that don't exercise CSV parsing."""
    workspace = create_workspace(
        spark, location, ["site_associations", *inputs], _STORED_TABLES
    )
    caregiver_job.run(
        workspace, open_archive(spark, location).caregiver_folder(), **options
    )
    return workspace


def caregiver_file_replay(spark: SparkSession, location: str) -> DataFrame:
    """Return the stored caregiver table as if pending files were merged one at a time, in order.

    After an outage, this reproduces the result of the missed daily runs.
    """
    return (
        _run_update_from_parsed_feed(spark, location, file_by_file=True)
        .table(CAREGIVER)
        .read()
    )


CAREGIVERS_FILE_BY_FILE_SQL = sql.upsert_in_order(
    "caregiver_staging",
    f"""(
    SELECT dense_rank() OVER (ORDER BY modification_time, file_path) AS step,
        {sql.CAREGIVER_COLUMNS}
    FROM (
        SELECT DISTINCT * EXCLUDE (caregiver_icn) FROM {sql.FEED}
        WHERE {sql.IS_PRIMARY} AND {sql.IS_ELIGIBLE} AND {_IN_PENDING_FILE}
        QUALIFY {sql.is_latest("file_path, icn", "created_date")})
    JOIN landing_files USING (file_path) JOIN {sql.EDIPI_OWNERS} USING (icn))""",
)


def caregiver_merge_if_newer(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the feed into the stored caregiver table, overwriting only with newer records.

    One record is selected per EDIPI, so the merge has no conflicts and is idempotent.
    """
    workspace = create_workspace(spark, location, ["site_associations"], [CAREGIVER])
    return caregiver_job.merge_if_newer(
        workspace, open_archive(spark, location)["caregiver_feed"]
    )


def _upsert_if_newer_sql(table: str, updates: str) -> str:
    return f"""
        WITH stored AS (FROM {table}), offered AS (FROM {updates}),
        compared AS (
            SELECT old, new,
                coalesce(new.sdp_event_created_timestamp, '-infinity')
                    > coalesce(old.sdp_event_created_timestamp, '-infinity') AS newer
            FROM stored old LEFT JOIN offered new ON old.edipi = new.edipi)
        SELECT unnest(old), 'kept' AS outcome FROM compared WHERE NOT newer
        UNION ALL SELECT unnest(compared.new), 'updated' FROM compared WHERE newer
        UNION ALL SELECT offered.*, 'inserted' FROM offered ANTI JOIN stored USING (edipi)"""


CAREGIVERS_MERGED_IF_NEWER_SQL = _upsert_if_newer_sql(
    CAREGIVER, sql.BEST_RECORD_PER_EDIPI
)


def caregiver_update_with_endings(spark: SparkSession, location: str) -> DataFrame:
    """Update the stored caregiver table, including revocations and discharges.

    The daily run filters out terminated cases before merging, so their approvals remain in the
    table. This update writes a termination once a caregiver has no open case for any veteran.
    """
    workspace = _run_update_from_parsed_feed(
        spark, location, "caregiver_roster", with_endings=True
    )
    return workspace.table(CAREGIVER).read()


_EFFECTIVE_UPDATES = f"""(
    WITH history AS (
        SELECT * FROM {sql.FEED} SEMI JOIN landing_files USING (file_path)
        WHERE contains(file_path, 'csv')
        UNION ALL BY NAME SELECT * FROM {sql.ROSTER}),
    cases AS (
        SELECT DISTINCT icn, veteran_icn, caregiver_status, dispositioned_date, benefits_end_date,
            created_date, coalesce({sql.IS_ELIGIBLE}, false) AS is_open
        FROM history WHERE {sql.IS_PRIMARY}
            AND icn IN (SELECT icn FROM {sql.FEED} WHERE {sql.IS_PRIMARY} AND {_IN_PENDING_FILE})
        QUALIFY {sql.is_latest("icn, veteran_icn", "created_date")})
    SELECT {sql.CAREGIVER_COLUMNS}
    FROM (FROM cases QUALIFY {sql.is_latest("icn", "is_open DESC, created_date")})
    JOIN {sql.EDIPI_OWNERS} USING (icn))"""

CAREGIVERS_WITH_ENDINGS_SQL = (
    f"SELECT * FROM {sql.upsert(CAREGIVER, _EFFECTIVE_UPDATES)}"
)


def caregiver_quarantine_release(spark: SparkSession, location: str) -> DataFrame:
    """Update the caregiver table, then resolve quarantined conflicts with tie-breaking rules.

    A quarantined EDIPI keeps its existing row until the conflict is resolved.
    """
    return caregiver_job.release_quarantine(
        _run_update_from_parsed_feed(spark, location)
    )


QUARANTINED_CAREGIVERS_SQL = f"""
    FROM {_PENDING_UPDATES} SEMI JOIN caregiver_staging USING (edipi)
    QUALIFY count(*) OVER (PARTITION BY edipi) > 1"""

_LATEST_QUARANTINED_ROWS = f"""(
    FROM ({QUARANTINED_CAREGIVERS_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY edipi
        ORDER BY sdp_event_created_timestamp DESC, icn DESC, status DESC, status_begin_date DESC,
            status_termination_date DESC) = 1)"""

RELEASED_CAREGIVERS_SQL = f"""
    SELECT * EXCLUDE (outcome)
    FROM ({_upsert_if_newer_sql(f"({UPDATED_CAREGIVERS_SQL})", _LATEST_QUARANTINED_ROWS)})"""


def caregiver_change_log(spark: SparkSession, location: str) -> DataFrame:
    """Return the rows that an update adds to and removes from the stored caregiver table.

    Unlike an extract by creation time, this captures rows overwritten by late-arriving records.
    """
    workspace = _run_update_from_parsed_feed(spark, location)
    return extract.log_changes(workspace, CAREGIVER, first_after=1).drop("version")


CAREGIVER_CHANGES_SQL = f"""
    WITH updated AS MATERIALIZED ({UPDATED_CAREGIVERS_SQL})
    SELECT change, count(*) AS copies, * EXCLUDE (change)
    FROM (
        SELECT 'added' AS change, * FROM (FROM updated EXCEPT ALL FROM caregiver_staging)
        UNION ALL SELECT 'removed', * FROM (FROM caregiver_staging EXCEPT ALL FROM updated))
    GROUP BY ALL"""
