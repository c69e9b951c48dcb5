"""Queries that build, update, repair and audit the disability table."""

import re
from collections import defaultdict
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from musterroll.jobs import disability as disability_jobs
from musterroll.jobs import intake, maintenance
from musterroll.jobs.workspace import DISABILITY, IDENTITY
from musterroll.plans import disability
from musterroll.plans import disability_reports as reports
from musterroll.plans.disability_files import split_rating_fields
from musterroll.queries import shared_sql as sql
from musterroll.queries.replay import open_archive, with_inputs, create_workspace
from musterroll.sources import files, storage
from musterroll.sources.archive import Archive
from musterroll.sources.scratch import ScratchFolder

_ROSTER = (
    f"(SELECT {sql.integer('ptcpnt_vet_id')} AS participant_id FROM disability_roster)"
)
_DECEMBER_RATINGS = f"""(
    FROM {sql.ACCEPTED_RATINGS}
    WHERE file_date = DATE '2023-12-31' AND participant_id IS NOT NULL)"""


def _columns_sql(last_update: str, event_time: str) -> str:
    return f"""
        edipi, icn, 'SCD' AS batch_cd, {sql.PADDED_PERCENTAGE} AS sc_combined_disability_percentage,
        pt_indicator, NULL::VARCHAR AS individual_unemployability,
        NULL::VARCHAR AS status_begin_date, {last_update}::VARCHAR AS status_last_update,
        NULL::VARCHAR AS status_termination_date,
        {event_time}::TIMESTAMP AS sdp_event_created_timestamp"""


def _initial_rows_sql(identity_table: str) -> str:
    return f"""(
        SELECT {_columns_sql("NULL", "'2023-11-29'")} FROM {_ROSTER}
        LEFT JOIN {sql.identified_participants(identity_table)} USING (participant_id)
        LEFT JOIN {sql.FILE_RATINGS} USING (participant_id))"""


def _updates_sql(identity_table: str, condition: str = "true") -> str:
    return f"""(
        SELECT {_columns_sql("rating_date", "file_date")} FROM {sql.ACCEPTED_RATINGS}
        LEFT JOIN {sql.identified_participants(identity_table)} USING (participant_id) WHERE {condition})"""


def rebuilt_table_sql(identity_table: str) -> str:
    """Return a subquery for the disability job's output, using the given identity table."""
    december_updates = _updates_sql(identity_table, "file_date = DATE '2023-12-31'")
    return sql.upsert(_initial_rows_sql(identity_table), december_updates)


def _get_current_month_untied_ratings(archive: Archive) -> DataFrame:
    is_current_month = col("file_date") == archive.rules.monthly_file_date
    ratings = disability.parse_monthly_ratings(
        archive["disability_monthly"].filter(is_current_month)
    )
    return disability.get_latest_untied_ratings(ratings)


def disability_initial_load(spark: SparkSession, location: str) -> DataFrame:
    """Run the initial disability table load, joining the roster to identities and ratings.

    Participants without an identity or a rating are retained, and duplicates in any input cause
    join fan-out.
    """
    workspace = create_workspace(
        spark, location, ["disability_roster", "rating_lines"], [IDENTITY]
    )
    return disability_jobs.load_roster(workspace)


INITIAL_DISABILITY_SQL = f"SELECT * FROM {_initial_rows_sql(IDENTITY)}"


def disability_job(spark: SparkSession, location: str) -> DataFrame:
    """Reload the disability table from the roster and upsert the December file.

    Every run starts from the roster, so the job is idempotent.
    """
    inputs = ["disability_roster", "rating_lines", "disability_monthly"]
    return disability_jobs.run(create_workspace(spark, location, inputs, [IDENTITY]))


REBUILT_DISABILITY_SQL = f"SELECT * FROM {rebuilt_table_sql(IDENTITY)}"


def disability_monthly_backfill(spark: SparkSession, location: str) -> DataFrame:
    """Merge every monthly file into the stored disability table, oldest first.

    Backfills multiple months with a single table rewrite.
    """
    workspace = create_workspace(
        spark, location, ["disability_monthly"], [IDENTITY, DISABILITY]
    )
    return disability_jobs.backfill(workspace)


BACKFILLED_DISABILITY_SQL = sql.upsert_in_order(
    "disability_staging",
    f"""(
    SELECT dense_rank() OVER (ORDER BY sdp_event_created_timestamp) AS step, *
    FROM {_updates_sql(IDENTITY)})""",
)


# An EDIPI is treated as an existing key after the first month that has an update for it.
QUARANTINED_RATINGS_SQL = f"""
    FROM {_updates_sql(IDENTITY)} WHERE edipi IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY edipi, sdp_event_created_timestamp) > 1 AND (
        sdp_event_created_timestamp > min(sdp_event_created_timestamp) OVER (PARTITION BY edipi)
        OR edipi IN (SELECT edipi FROM disability_staging))"""


def disability_quarantine_release(spark: SparkSession, location: str) -> DataFrame:
    """Backfill the disability table, resolve quarantined updates and return rows with outcomes.

    The latest rating takes precedence. Conflicting ratings with the same date remain quarantined
    for manual review.
    """
    workspace = create_workspace(
        spark, location, ["disability_monthly"], [IDENTITY, DISABILITY]
    )
    disability_jobs.backfill(workspace)
    return disability_jobs.release_quarantine(workspace)


RELEASED_DISABILITY_SQL = f"""
    WITH leaders AS (
        SELECT DISTINCT * FROM ({QUARANTINED_RATINGS_SQL})
        QUALIFY rank() OVER (
            PARTITION BY edipi
            ORDER BY sdp_event_created_timestamp DESC, status_last_update::INTEGER DESC) = 1),
    offers AS (
        SELECT edipi, count(*) AS ties, any_value(leaders) AS leader FROM leaders GROUP BY edipi),
    judged AS (
        SELECT stored, leader,
            CASE WHEN ties IS NULL THEN 'kept'
                WHEN stored.sdp_event_created_timestamp > leader.sdp_event_created_timestamp
                    THEN 'superseded'
                WHEN ties > 1 THEN 'held' ELSE 'released' END AS outcome
        FROM ({BACKFILLED_DISABILITY_SQL}) stored LEFT JOIN offers ON offers.edipi = stored.edipi)
    SELECT unnest(if(outcome = 'released', leader, stored)), outcome FROM judged"""


def monthly_folder_intake_job(spark: SparkSession, location: str) -> DataFrame:
    """Ingest monthly files from a flat landing folder and return merge counts per month.

    File dates come from file names only. The second month arrives last; it is processed once and
    does not overwrite updates from later months.
    """
    workspace = create_workspace(spark, location, stored=[IDENTITY, DISABILITY])
    with ScratchFolder(spark, "deliveries") as scratch:
        export_dir = f"{scratch.path}/outbox"
        landing_dir = f"{scratch.path}/landing"
        source = replace(
            files.build_csv_output_source(landing_dir),
            month_pattern=r"^ratings_(\d{4})(\d\d)_",
        )
        workspace = with_inputs(workspace, disability_monthly=source)
        folders = open_archive(spark, location).export_by_month(
            "disability_monthly", export_dir
        )
        paths_by_month = defaultdict(list)
        for folder in folders:
            names = storage.list_names(spark, f"{export_dir}/{folder}")
            paths_by_month[re.sub(r"\D", "", folder)[:6]] += [
                f"{export_dir}/{folder}/{name}" for name in names
            ]
        first_month, *later_months = paths_by_month
        for month in (first_month, *later_months[1:], *later_months[:1]):
            for index, path in enumerate(paths_by_month[month]):
                storage.publish(
                    spark, path, f"{landing_dir}/ratings_{month}_{index}.csv"
                )
            month_counts = disability_jobs.take_months(workspace)
    return month_counts


MONTH_COUNTS_SQL = f"""
    WITH disability_monthly AS (
        SELECT * REPLACE (last_day(file_date) AS file_date) FROM main.disability_monthly),
    months AS (
        SELECT file_date, row_count,
            row_number() OVER (ORDER BY place = 2, file_date)::INTEGER AS run_number
        FROM (
            SELECT file_date, count(*) AS row_count, row_number() OVER (ORDER BY file_date) AS place
            FROM disability_monthly GROUP BY file_date)),
    offers AS (
        SELECT edipi, file_date, run_number, count(*) AS updates
        FROM {_updates_sql(IDENTITY)} JOIN months ON file_date = sdp_event_created_timestamp
        GROUP BY ALL),
    merges AS (
        WITH RECURSIVE states AS (
            SELECT 0 AS run_number, edipi, count(batch_cd) AS held,
                max(sdp_event_created_timestamp) AS newest, NULL::VARCHAR AS fate
            FROM (SELECT DISTINCT edipi FROM offers) LEFT JOIN disability_staging USING (edipi)
            GROUP BY edipi
            UNION ALL
            SELECT run_number, edipi, if(outcome = 'inserted', updates, held),
                if(outcome IN ('inserted', 'applied'), file_date::TIMESTAMP, newest), outcome
            FROM (
                SELECT states.run_number + 1 AS run_number, states.edipi, held, newest, updates,
                    file_date,
                    CASE WHEN updates IS NULL THEN NULL
                        WHEN states.edipi IS NULL OR held = 0 THEN 'inserted'
                        WHEN newest > file_date THEN 'outdated'
                        WHEN updates > 1 THEN 'quarantined' ELSE 'applied' END AS outcome
                FROM states LEFT JOIN offers ON offers.run_number = states.run_number + 1
                    AND offers.edipi IS NOT DISTINCT FROM states.edipi
                WHERE states.run_number < (SELECT count(*) FROM months)))
        SELECT offers.*, fate, held, fate IN ('inserted', 'applied') AS writes
        FROM states JOIN offers ON offers.run_number = states.run_number
            AND offers.edipi IS NOT DISTINCT FROM states.edipi),
    survivors AS (
        SELECT file_date::TIMESTAMP AS stamp, held FROM merges WHERE writes
        QUALIFY edipi IS NULL OR run_number = max(run_number) OVER (PARTITION BY edipi)
        UNION ALL SELECT sdp_event_created_timestamp, 1
        FROM disability_staging ANTI JOIN (FROM merges WHERE writes) USING (edipi))
    SELECT file_date, run_number, row_count,
        sum(if(fate = 'inserted', updates, 0))::BIGINT AS inserted,
        sum(if(fate = 'outdated', updates, 0))::BIGINT AS outdated,
        sum(if(fate = 'quarantined', updates, 0))::BIGINT AS quarantined,
        sum(if(fate = 'applied', updates, 0))::BIGINT AS applied,
        (SELECT coalesce(sum(held), 0)::BIGINT FROM survivors WHERE stamp = file_date)
            AS surviving_rows
    FROM months LEFT JOIN merges USING (file_date, run_number)
    GROUP BY file_date, run_number, row_count"""


def disability_latest_unambiguous(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest rating per participant and monthly file, quarantining ties.

    Ties never fall back to an older rating, because it is known to be stale.
    """
    raw_ratings = open_archive(spark, location)["disability_monthly"]
    return intake.select_latest_ratings(create_workspace(spark, location), raw_ratings)


LATEST_UNAMBIGUOUS_SQL = f"SELECT * FROM {sql.ACCEPTED_RATINGS}"


def disability_join_fanout(spark: SparkSession, location: str) -> DataFrame:
    """Find participants the initial load would duplicate or leave without an identity or rating.

    Uses per-key counts instead of the full join, so it is safe to run even when the load itself
    would cause a row explosion.
    """
    archive = open_archive(spark, location)
    return reports.compute_join_fanout(
        disability.get_roster_participants(archive["disability_roster"]),
        disability.get_identified_participants(archive[IDENTITY]),
        disability.parse_file_ratings(split_rating_fields(archive["rating_lines"])),
    )


JOIN_FANOUT_SQL = f"""
    WITH counts AS (
        SELECT participant_id, count(*) AS roster_rows,
            (SELECT count(*) FROM {sql.identified_participants()} known
             WHERE known.participant_id = roster.participant_id) AS identity_rows,
            (SELECT count(*) FROM {sql.FILE_RATINGS} rated
             WHERE rated.participant_id = roster.participant_id) AS rating_rows
        FROM {_ROSTER} roster GROUP BY participant_id)
    SELECT *, roster_rows * greatest(identity_rows, 1) * greatest(rating_rows, 1) AS output_rows
    FROM counts WHERE roster_rows <> 1 OR identity_rows <> 1 OR rating_rows <> 1"""


def disability_merge_preview(spark: SparkSession, location: str) -> DataFrame:
    """Preview the outcome of each update in the December file without modifying the stored table.

    Use this dry run to approve a monthly file before merging it.
    """
    archive = open_archive(spark, location)
    identities = disability.get_identified_participants(archive[IDENTITY])
    return reports.preview_merge(
        _get_current_month_untied_ratings(archive), identities, archive[DISABILITY]
    )


MERGE_PREVIEW_SQL = f"""
    WITH new AS (
        SELECT row_number() OVER () AS update_no, participant_id, edipi,
            {sql.PADDED_PERCENTAGE} AS new_percentage, pt_indicator AS new_pt_indicator,
            count(*) OVER (PARTITION BY edipi) AS rivals
        FROM {_DECEMBER_RATINGS} LEFT JOIN {sql.identified_participants()} USING (participant_id)),
    compared AS (
        SELECT new.*, count(old.edipi) AS stored_rows,
            max(sc_combined_disability_percentage) AS old_percentage,
            bool_and(sc_combined_disability_percentage IS NOT DISTINCT FROM new_percentage
                AND pt_indicator IS NOT DISTINCT FROM new_pt_indicator) AS same
        FROM new LEFT JOIN disability_staging old ON old.edipi = new.edipi GROUP BY ALL)
    SELECT participant_id, edipi,
        CASE WHEN edipi IS NULL THEN 'insert_without_key' WHEN stored_rows = 0 THEN 'insert'
            WHEN rivals > 1 THEN 'conflict' WHEN same THEN 'unchanged' ELSE 'update' END AS outcome,
        stored_rows, old_percentage, new_percentage, new_pt_indicator
    FROM compared"""


def disability_rating_changes(spark: SparkSession, location: str) -> DataFrame:
    """Find ratings whose percentage or indicator changed since the previous monthly file.

    The table stores only the latest rating, so it cannot provide this change history.
    """
    ratings = disability.parse_monthly_ratings(
        open_archive(spark, location)["disability_monthly"]
    )
    return reports.find_rating_changes(disability.get_latest_untied_ratings(ratings))


RATING_CHANGES_SQL = f"""
    WITH ratings AS (FROM {sql.ACCEPTED_RATINGS} WHERE participant_id IS NOT NULL)
    SELECT new.participant_id, new.file_date, old.file_date AS previous_file_date, new.percentage,
        old.percentage AS previous_percentage, new.pt_indicator,
        old.pt_indicator AS previous_pt_indicator
    FROM ratings new
    ASOF JOIN ratings old ON new.participant_id = old.participant_id
        AND new.file_date > old.file_date
    WHERE new.percentage IS DISTINCT FROM old.percentage
        OR new.pt_indicator IS DISTINCT FROM old.pt_indicator"""


def disability_source_disagreement(spark: SparkSession, location: str) -> DataFrame:
    """Find lines in the rating file that conflict with the December monthly file.

    Both files populate the same two columns, and the monthly file silently takes precedence.
    """
    archive = open_archive(spark, location)
    file_ratings = disability.parse_file_ratings(
        split_rating_fields(archive["rating_lines"]), "line_no"
    )
    return reports.find_source_mismatches(
        file_ratings, _get_current_month_untied_ratings(archive)
    )


SOURCE_DISAGREEMENT_SQL = f"""
    SELECT line_no, participant_id, rated.percentage AS rating_percentage,
        monthly.percentage AS monthly_percentage, rated.pt_indicator AS rating_indicator,
        monthly.pt_indicator AS monthly_indicator,
        CASE WHEN (rating_percentage <> monthly_percentage) IS NOT TRUE THEN 'indicator'
            WHEN rating_indicator <> monthly_indicator THEN 'both' ELSE 'percentage' END
            AS differs_in
    FROM {sql.FILE_RATINGS} rated JOIN {_DECEMBER_RATINGS} monthly USING (participant_id)
    WHERE rated.percentage <> monthly.percentage OR rated.pt_indicator <> monthly.pt_indicator"""


def deceased_participants_listed(spark: SparkSession, location: str) -> DataFrame:
    """Find participants reported deceased in the monthly files but still in the disability table.

    Merges ignore the date of death and never delete rows, so the partner is not notified.
    """
    archive = open_archive(spark, location)
    identities = disability.get_identified_participants(archive[IDENTITY])
    return reports.find_deceased_in_table(
        archive["disability_monthly"], identities, archive[DISABILITY]
    )


LISTED_DECEASED_SQL = f"""
    WITH reports AS (
        SELECT {sql.integer("ptcpnt_id")} AS participant_id, file_date,
            ({sql.integer("date_of_death", "INTEGER")})::VARCHAR AS digits,
            if(length(digits) = 8, try_strptime(digits, '%Y%m%d')::DATE, NULL) AS died_on
        FROM disability_monthly),
    newest AS (
        FROM reports QUALIFY row_number() OVER (
            PARTITION BY participant_id ORDER BY file_date DESC, died_on DESC NULLS LAST) = 1)
    SELECT participant_id, icn, file_date, died_on AS date_of_death, count(*) AS stored_rows
    FROM newest
    JOIN (SELECT DISTINCT participant_id, icn FROM {sql.identified_participants()}) USING (participant_id)
    JOIN disability_staging USING (icn)
    WHERE died_on IS NOT NULL GROUP BY ALL"""


def disability_key_repair(spark: SparkSession, location: str) -> DataFrame:
    """Fill in missing EDIPIs in the stored disability table from the current identity table.

    EDIPI is the merge key, so rows without one cannot be updated until they are repaired.
    """
    workspace = create_workspace(spark, location, stored=[IDENTITY, DISABILITY])
    return maintenance.repair_disability_keys(workspace)


KEY_REPAIR_SQL = """
    WITH safe AS (
        SELECT icn, edipi AS learned
        FROM (SELECT DISTINCT icn, edipi FROM identity_correlations WHERE icn <> '' AND edipi <> '')
        QUALIFY count(*) OVER (PARTITION BY icn) = 1 AND count(*) OVER (PARTITION BY edipi) = 1),
    judged AS (
        SELECT *,
            CASE WHEN edipi IS NOT NULL THEN 'keyed' WHEN learned IS NULL THEN 'unresolved'
                WHEN learned IN (SELECT edipi FROM disability_staging) THEN 'key_in_use'
                ELSE 'repaired' END AS outcome
        FROM disability_staging LEFT JOIN safe USING (icn))
    SELECT * EXCLUDE (learned) REPLACE (if(outcome = 'repaired', learned, edipi) AS edipi)
    FROM judged"""


def disability_table_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate the stored disability table to one row per person, archiving the removed rows.

    Duplicates accumulate because every merge reinserts updates that have no EDIPI.
    """
    return maintenance.deduplicate_disability(
        create_workspace(spark, location, stored=[DISABILITY])
    )


DEDUPLICATED_DISABILITY_SQL = """
    SELECT *, count(*) OVER person - 1 AS removed_rows
    FROM disability_staging whole_row
    WINDOW person AS (
        PARTITION BY coalesce('edipi ' || edipi, 'icn ' || icn),
            if(edipi IS NULL AND icn IS NULL, whole_row, NULL))
    QUALIFY row_number() OVER (
        person ORDER BY sdp_event_created_timestamp DESC, status_last_update DESC,
            sc_combined_disability_percentage DESC, pt_indicator DESC, icn DESC, batch_cd DESC,
            individual_unemployability DESC, status_begin_date DESC, status_termination_date DESC
    ) = 1"""
