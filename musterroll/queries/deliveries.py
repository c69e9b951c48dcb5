"""Queries on the landing folders and the run history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from musterroll.jobs import caregiver as caregiver_job
from musterroll.jobs import identity as identity_job
from musterroll.jobs.history import last_watermark
from musterroll.plans import caregivers, deliveries
from musterroll.queries import shared_sql as sql
from musterroll.queries.replay import open_archive, create_workspace
from musterroll.schemas import CAREGIVER_FEED
from musterroll.sources.files import to_source_schema
from musterroll.sources.landing import LandingFolder
from musterroll.sources.scratch import ScratchFolder, materialize

_IS_DATA_FILE = """(
    folder = 'associations' OR (folder = 'caregivers' AND contains(file_path, 'csv')))"""
_FILES_WITH_ROW_COUNTS = """(
    SELECT *, if(
        folder = 'associations',
        (SELECT count(*) FROM site_associations log WHERE log.file_path = listed.file_path),
        (SELECT count(*) FROM caregiver_feed feed WHERE feed.file_path = listed.file_path)
    ) AS row_count
    FROM landing_files listed)"""


def pending_files(spark: SparkSession, location: str) -> DataFrame:
    """List each incremental job's unprocessed files with their read order and row counts.

    Files that a job has already processed are not scanned.
    """
    archive = open_archive(spark, location)

    def get_pending_for_job(
        job: str, folder: LandingFolder, start_ms: int | None
    ) -> DataFrame:
        watermark = last_watermark(archive["run_history"], job, start_ms)
        rows = folder.read(folder.backlog(watermark))
        return deliveries.with_row_counts(
            folder.data_files(watermark), rows
        ).withColumns({"job": lit(job), "watermark_ms": lit(watermark).cast("long")})

    association_files = get_pending_for_job(
        identity_job.JOB, archive.association_folder(), None
    )
    feed_files = get_pending_for_job(
        caregiver_job.JOB, archive.caregiver_folder(), archive.rules.caregiver_start_ms
    )
    return deliveries.with_read_order(association_files.unionByName(feed_files))


PENDING_FILES_SQL = f"""
    SELECT job, file_path, modification_time, watermark_ms,
        row_number() OVER (PARTITION BY job ORDER BY modification_time, file_path)::INTEGER
            AS read_order,
        row_count
    FROM (
        SELECT *, if(folder = 'associations', 'identity', 'caregiver') AS job,
            if(folder = 'associations', {sql.IDENTITY_WATERMARK}, {sql.CAREGIVER_WATERMARK})
                AS watermark_ms
        FROM {_FILES_WITH_ROW_COUNTS} WHERE {_IS_DATA_FILE})
    WHERE watermark_ms IS NULL OR modification_time > watermark_ms"""


def run_history_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Upsert one run of each incremental job into the run history and return the result.

    Identity runs are keyed by day and caregiver runs by watermark, so recording a run is
    idempotent.
    """
    archive = open_archive(spark, location)
    table = create_workspace(spark, location, stored=["run_history"]).table(
        "run_history"
    )

    history = identity_job.history_in(table)
    backlog = archive.association_folder().backlog(history.watermark())
    history.record(identity_job.build_run_record(backlog, archive.rules))

    history = caregiver_job.history_in(table)
    feed = archive.caregiver_folder()
    backlog = feed.backlog(history.watermark(archive.rules.caregiver_start_ms))
    records = caregivers.eligible_records(feed.read(backlog), archive.rules)
    with ScratchFolder(spark, "records") as scratch:
        history.record(caregiver_job.take(records, backlog, archive.rules, scratch)[1])
    return table.read()


RECORDED_RUNS_SQL = f"""
    WITH records AS (
        FROM {sql.FEED} WHERE {sql.IS_PRIMARY} AND {sql.IS_ELIGIBLE}
            AND {sql.in_feed_file_after(sql.CAREGIVER_WATERMARK)}),
    newest AS (
        SELECT DISTINCT icn, veteran_icn, caregiver_status, dispositioned_date, benefits_end_date
        FROM records QUALIFY {sql.is_latest("icn, veteran_icn", "created_date")}),
    new AS (
        SELECT 'identity' AS job, DATE '2024-04-01' AS run_date,
            max(modification_time) AS watermark_ms,
            count(*) FILTER ({sql.IN_NEW_ASSOCIATION_FILE}) AS file_count,
            NULL::BIGINT AS upsert_rows, NULL::BIGINT AS deduped_upsert_rows
        FROM landing_files WHERE folder = 'associations' HAVING count(*) > 0
        UNION ALL
        SELECT 'caregiver', DATE '2024-04-01', max(modification_time),
            count(*) FILTER ({sql.in_feed_file_after(sql.CAREGIVER_WATERMARK)}),
            (SELECT count(*) FROM records), (SELECT count(*) FROM newest)
        FROM landing_files WHERE folder = 'caregivers' HAVING count(*) > 0)
    SELECT unnest(if(new.job IS NULL, old, new))
    FROM run_history old FULL JOIN new ON old.job = new.job
        AND if(old.job = 'identity', old.run_date::VARCHAR, old.watermark_ms::VARCHAR)
            = if(new.job = 'identity', new.run_date::VARCHAR, new.watermark_ms::VARCHAR)"""


def late_rows_by_file(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows in each association file that are stale, re-sent or ingested over a day late.

    The daily identity update treats a stale row as the latest version, so such files require an
    update with deletes.
    """
    folder = open_archive(spark, location).association_folder()
    return deliveries.late_rows(folder.read(), folder.listing())


LATE_ROWS_BY_FILE_SQL = """
    WITH listed AS (FROM landing_files WHERE folder = 'associations'),
    landed AS (
        SELECT file_path, modified_at, ingested_at, max(modified_at) OVER (
            PARTITION BY icn, site_sid, site_identifier ORDER BY modification_time
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
        FROM site_associations JOIN listed USING (file_path))
    SELECT listed.file_path, count(landed.file_path) AS row_count,
        count(*) FILTER (modified_at < earlier) AS stale_rows,
        count(*) FILTER (modified_at = earlier) AS resent_rows,
        count(*) FILTER (ingested_at > modified_at + INTERVAL 24 HOUR) AS late_rows
    FROM listed LEFT JOIN landed ON landed.file_path = listed.file_path GROUP BY ALL"""


def file_volume_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Compare each data file's row count with the median of the previous 14 files.

    Flags truncated or duplicated deliveries before they are merged.
    """
    archive = open_archive(spark, location)

    def count_file_rows(folder: LandingFolder) -> DataFrame:
        return deliveries.with_row_counts(folder.data_files(), folder.read())

    row_counts = count_file_rows(archive.association_folder()).unionByName(
        count_file_rows(archive.caregiver_folder())
    )
    return deliveries.detect_volume_anomalies(row_counts)


FILE_VOLUME_ANOMALIES_SQL = f"""
    SELECT *,
        CASE WHEN baseline IS NULL THEN 'unknown' WHEN row_count < baseline / 3 THEN 'low'
            WHEN row_count > 2 * baseline THEN 'high' ELSE 'ok' END AS verdict
    FROM (
        SELECT file_path, folder, row_count,
            if(count(*) OVER recent = 14, median(row_count) OVER recent, NULL) AS baseline
        FROM {_FILES_WITH_ROW_COUNTS} WHERE {_IS_DATA_FILE}
        WINDOW recent AS (
            PARTITION BY folder ORDER BY modification_time, file_path
            ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))"""


def caregiver_feed_profile(spark: SparkSession, location: str) -> DataFrame:
    """Compare the schema that Spark infers from the feed's CSV files with the declared schema.

    A date field inferred as a string contains values that the jobs would parse as null.
    """
    feed = create_workspace(spark, location, ["caregiver_feed"]).caregiver_feed()
    with ScratchFolder(spark, "profile") as scratch:
        declared_schema = to_source_schema(CAREGIVER_FEED, feed.source)
        profile = deliveries.profile_fields(
            feed.read_inferred(scratch), declared_schema
        )
        return materialize(profile, "profile")
