"""Queries that archive deliveries, publish tables for downstream use, and clean up the warehouse."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, isnull, lit, struct

from musterroll.config import Source
from musterroll.jobs import archiving, caregiver, cleanup, disability, identity, publish
from musterroll.jobs.workspace import CAREGIVER, DISABILITY, IDENTITY, Workspace
from musterroll.queries import caregivers as caregiver_queries
from musterroll.queries import disability as disability_queries
from musterroll.queries.identity import UPDATED_IDENTITIES_SQL
from musterroll.queries.replay import open_archive, with_inputs, create_workspace
from musterroll.sources.scratch import ScratchFolder
from musterroll.sources.stored_table import QUARANTINE, StoredTable


def association_delivery_archive_job(spark: SparkSession, location: str) -> DataFrame:
    """Consolidate association deliveries into one table and return control totals for each.

    Deliveries rotate through single-file, folder and nested-folder layouts. The totals can be
    reconciled against the source system's and do not depend on the layout.
    """
    with ScratchFolder(spark, "deliveries") as scratch:
        landing = f"{scratch.path}/landing"
        delivery_names = open_archive(spark, location).export_in_layouts(
            landing, scratch
        )
        workspace = with_inputs(
            create_workspace(spark, location), site_associations=Source(landing)
        )
        return archiving.run(workspace, delivery_names)


DELIVERY_TOTALS_SQL = """
    SELECT file_path,
        ['nested', 'file', 'folder'][1 + row_number() OVER (ORDER BY file_path) % 3] AS layout,
        count(*) AS row_count, count(DISTINCT icn) AS person_count,
        min(modified_at) AS first_modified, max(modified_at) AS last_modified
    FROM site_associations GROUP BY file_path"""


def plain_folder_publish_job(spark: SparkSession, location: str) -> DataFrame:
    """Publish the tables and extracts as plain folders for any consumer and return the manifest.

    Larger extracts are published first, so the totals show that existing output is fully replaced.
    """
    workspace = create_workspace(
        spark, location, stored=[IDENTITY, CAREGIVER, DISABILITY]
    )
    initial_rules = replace(
        workspace.rules, extract_since=workspace.rules.caregiver_roster_date
    )
    publish.run(Workspace(spark, replace(workspace.config, rules=initial_rules)))
    return publish.run(workspace)


PUBLICATION_MANIFEST_SQL = """
    WITH whole AS (
        SELECT 'identity' AS output_name, edipi, icn, NULL::TIMESTAMP AS event_at
        FROM identity_correlations
        UNION ALL SELECT 'caregiver', edipi, icn, sdp_event_created_timestamp FROM caregiver_staging
        UNION ALL
        SELECT 'disability', edipi, icn, sdp_event_created_timestamp FROM disability_staging),
    published AS (
        FROM whole UNION ALL
        SELECT * REPLACE (output_name || '_extract' AS output_name) FROM whole
        WHERE event_at >= TIMESTAMP '2023-11-30'),
    outputs(name) AS (
        VALUES ('identity'), ('caregiver'), ('disability'), ('caregiver_extract'),
            ('disability_extract'))
    SELECT name AS output_name, count(published.output_name) AS row_count,
        count(published.output_name) - count(edipi) AS keyless_rows,
        count(DISTINCT edipi) AS edipi_count, count(DISTINCT icn) AS person_count,
        min(event_at) AS first_event_at, max(event_at) AS last_event_at
    FROM outputs LEFT JOIN published ON published.output_name = name GROUP BY name"""


def storage_cleanup_job(spark: SparkSession, location: str) -> DataFrame:
    """Summarize the three tables after a day's jobs and a cleanup that retains one version.

    The totals should match those from running the jobs alone: cleanup must not lose any rows.
    """
    inputs = [
        "site_associations",
        "institutions",
        "caregiver_feed",
        "disability_monthly",
    ]
    stored_tables = [*publish.TABLES.values(), identity.HISTORY, caregiver.HISTORY]
    workspace = create_workspace(spark, location, inputs, stored_tables)
    for job in (disability.backfill, identity.run, caregiver.run):
        job(workspace)
    cleanup.run(workspace, versions_kept=1)
    totals = (
        _contents(name, workspace.table(table))
        for name, table in publish.TABLES.items()
    )
    return reduce(DataFrame.union, totals)


def _contents(name: str, table: StoredTable) -> DataFrame:
    df = table.read()
    quarantined_df = table.read(QUARANTINE, or_empty=df.schema).select(lit(None))
    return (
        df.select(struct("*").alias("row"))
        .union(quarantined_df)
        .agg(
            lit(name).alias("table_name"),
            count("row").alias("row_count"),
            count_distinct("row").alias("distinct_rows"),
            count_distinct("row.icn").alias("person_count"),
            count_if(isnull("row")).alias("quarantined_rows"),
        )
    )


def _contents_sql(name: str, table_sql: str, quarantine_sql: str) -> str:
    return f"""
        SELECT '{name}' AS table_name, count(*) AS row_count,
            count(DISTINCT stored) AS distinct_rows,
            count(DISTINCT icn) AS person_count,
            (SELECT count(*) FROM ({quarantine_sql})) AS quarantined_rows
        FROM ({table_sql}) stored"""


TABLE_CONTENTS_SQL = " UNION ALL ".join(
    [
        _contents_sql("identity", UPDATED_IDENTITIES_SQL, "SELECT 1 WHERE false"),
        _contents_sql(
            "caregiver",
            caregiver_queries.UPDATED_CAREGIVERS_SQL,
            caregiver_queries.QUARANTINED_CAREGIVERS_SQL,
        ),
        _contents_sql(
            "disability",
            disability_queries.BACKFILLED_DISABILITY_SQL,
            disability_queries.QUARANTINED_RATINGS_SQL,
        ),
    ]
)
