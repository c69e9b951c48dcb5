"""Queries that replay an archive through the streaming jobs and return their output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from musterroll.jobs.workspace import DISABILITY
from musterroll.queries import shared_sql as sql
from musterroll.queries.replay import replay_stream
from musterroll.streaming import changes, edipi_match, keyed, monitors, tables

_LOG_INPUTS = ("site_associations",)


def stream_identity_table(spark: SparkSession, location: str) -> DataFrame:
    """Return the identity table built from the association stream, handling deletes and conflicts.

    After each micro-batch, the table matches a full rebuild from the rows received so far.
    """
    workspace = replay_stream(
        spark, location, tables.maintain_identities, _LOG_INPUTS, ["institutions"]
    )
    return keyed.read(workspace.table(tables.LIVE_IDENTITIES))


LIVE_IDENTITIES_SQL = f"SELECT * FROM {sql.identity_table()} WHERE icn IS NOT NULL"


def stream_caregiver_merge(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest eligible caregiver record per EDIPI from the feed stream.

    The result does not depend on file arrival order.
    """
    workspace = replay_stream(
        spark, location, tables.maintain_caregivers, ["caregiver_feed"], _LOG_INPUTS
    )
    return keyed.read(workspace.table(tables.LIVE_CAREGIVERS))


LIVE_CAREGIVERS_SQL = f"SELECT * FROM {sql.BEST_RECORD_PER_EDIPI}"


def stream_disability_ratings(spark: SparkSession, location: str) -> DataFrame:
    """Return the current rating per participant from the stream of monthly files.

    A month with a tied rating is ignored, so the participant keeps an earlier month's rating.
    """
    workspace = replay_stream(
        spark, location, tables.maintain_ratings, ["disability_monthly"]
    )
    return tables.get_current_ratings(workspace)


LIVE_RATINGS_SQL = f"""
    SELECT participant_id, file_date, rating_date,
        {sql.PADDED_PERCENTAGE} AS sc_combined_disability_percentage, pt_indicator
    FROM {sql.ACCEPTED_RATINGS} WHERE participant_id IS NOT NULL
    QUALIFY {sql.is_latest("participant_id", "file_date")}"""


def stream_association_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate the association stream, emitting each distinct change exactly once.

    Consumers never see duplicates, at the cost of unbounded deduplication state.
    """
    workspace = replay_stream(spark, location, changes.deduplicate, _LOG_INPUTS)
    return workspace.table(changes.DISTINCT_CHANGES).read()


DISTINCT_CHANGES_SQL = (
    "SELECT DISTINCT * EXCLUDE (ingested_at, file_path) FROM site_associations"
)


def stream_late_row_routing(spark: SparkSession, location: str) -> DataFrame:
    """Return deduplicated on-time association changes and all deferred rows, tagged by ``route``.

    Deduplication state is retained for only a week. Rows that cannot be checked against it are
    deferred until the next rebuild.
    """
    workspace = replay_stream(spark, location, changes.route_late_rows, _LOG_INPUTS)
    table = workspace.table(changes.TIMELY_CHANGES)
    on_time_df = table.read().withColumn("route", lit(changes.ON_TIME))
    return table.read(changes.SET_ASIDE).unionByName(
        on_time_df, allowMissingColumns=True
    )


ROUTED_CHANGES_SQL = """
    WITH routed AS (
        SELECT * EXCLUDE (file_path),
            CASE WHEN modified_at IS NULL OR ingested_at IS NULL THEN 'undated'
                WHEN modified_at < ingested_at - INTERVAL 7 DAY THEN 'late'
                WHEN modified_at > ingested_at + INTERVAL 7 DAY THEN 'postdated'
                ELSE 'on_time' END AS route
        FROM site_associations)
    SELECT * FROM routed WHERE route <> 'on_time'
    UNION ALL SELECT DISTINCT * REPLACE (NULL AS ingested_at) FROM routed WHERE route = 'on_time'"""


def stream_site_activity(spark: SparkSession, location: str) -> DataFrame:
    """Count the stream's inserts, updates and deletes per site and load date.

    This makes a site that stops sending data, or deletes in bulk, visible the same day.
    """
    workspace = replay_stream(
        spark, location, monitors.count_site_activity, _LOG_INPUTS
    )
    return keyed.read(workspace.table(monitors.SITE_ACTIVITY))


SITE_ACTIVITY_SQL = """
    SELECT site_sid, ingested_at::DATE AS load_date, count(*) FILTER (op_code = 'I') AS insert_rows,
        count(*) FILTER (op_code = 'U') AS update_rows,
        count(*) FILTER (op_code = 'D') AS delete_rows,
        count(*) - insert_rows - update_rows - delete_rows AS other_rows,
        max(modified_at) AS last_modified
    FROM site_associations WHERE ingested_at IS NOT NULL GROUP BY site_sid, load_date"""


def stream_pow_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Return one alert per POW-flagged person missing from the disability table.

    Alerting from the stream avoids waiting for the quarterly check.
    """
    workspace = replay_stream(
        spark, location, monitors.raise_pow_alerts, _LOG_INPUTS, stored=[DISABILITY]
    )
    return keyed.read(workspace.table(monitors.POW_ALERTS))


POW_ALERTS_SQL = f"""
    SELECT icn, min(ingested_at) AS first_seen_at, max(ingested_at) AS last_seen_at,
        count(*) AS trigger_rows
    FROM site_associations ANTI JOIN disability_staging USING (icn)
    WHERE {sql.IS_ACTIVE} AND pow_flag = 'Y' AND icn IS NOT NULL GROUP BY icn"""


def stream_caregiver_edipi_match(spark: SparkSession, location: str) -> DataFrame:
    """Match caregiver records to EDIPI reports within a week of them with a stream-stream join.

    This identifies records whose key may have been changing when they arrived.
    """
    stream_inputs = ["caregiver_feed", *_LOG_INPUTS]
    workspace = replay_stream(
        spark, location, edipi_match.match_edipi_reports, stream_inputs
    )
    return workspace.table(edipi_match.EDIPI_MATCHES).read()


EDIPI_MATCHES_SQL = f"""
    SELECT icn, created_date, edipi, ingested_at
    FROM (SELECT DISTINCT icn, created_date FROM {sql.FEED} WHERE {sql.IS_PRIMARY})
    JOIN (SELECT DISTINCT icn, edipi, ingested_at FROM site_associations WHERE {sql.IS_EDIPI_REPORT})
        USING (icn)
    WHERE edipi IS NOT NULL
        AND ingested_at BETWEEN created_date - INTERVAL 7 DAY AND created_date + INTERVAL 7 DAY"""
