"""Transform care cases from the roster or the daily feed into caregiver table rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, lit, struct

from musterroll.config import Rules
from musterroll.functions.records import base_icn, is_eligible, is_primary, is_true
from musterroll.functions.times import timestamp_literal
from musterroll.operators.conform import conform
from musterroll.operators.joins import join_on, lookup
from musterroll.operators.latest import (
    deduplicate_with_count,
    get_max_row_per_key,
    latest,
)
from musterroll.operators.reuse import enable_shuffle_reuse
from musterroll.schemas import (
    CAREGIVER_RECORD,
    CAREGIVER_TABLE,
    EVENT_TIME_COLUMN,
    extend_schema,
)

# Identifies caregiver table rows to the partner.
BATCH_CODE = "CG"

CASE = ("icn", "veteran_icn")
STATUS_COLUMNS = ("status", "status_begin_date", "status_termination_date")
CREATED_DATE_COLUMN = "event_created_date"

# Deduplication by EDIPI keeps the row that sorts highest by these columns.
PRECEDENCE_COLUMNS = (EVENT_TIME_COLUMN, "icn", *STATUS_COLUMNS)


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Rename feed columns to match the table and strip the check digits from both ICNs."""
    renamed = feed.withColumnsRenamed(
        {
            "caregiver_icn": "icn",
            "caregiver_status": "status",
            "dispositioned_date": "status_begin_date",
            "benefits_end_date": "status_termination_date",
            "created_date": CREATED_DATE_COLUMN,
        }
    )
    return renamed.withColumns({name: base_icn(col(name)) for name in CASE})


def normalize_roster(roster: DataFrame, rules: Rules) -> DataFrame:
    """Normalize roster rows like feed rows, using the roster date as their creation date."""
    return normalize_feed(
        roster.withColumn(
            "created_date", timestamp_literal(rules.caregiver_roster_date)
        )
    )


def primary_records(feed: DataFrame, rules: Rules) -> DataFrame:
    """Return the feed records of primary caregivers, including cases that have ended."""
    return normalize_feed(feed).filter(is_primary(rules))


def eligible_records(feed: DataFrame, rules: Rules) -> DataFrame:
    """Return eligible feed records of primary caregivers. By default, only these update the table.

    This filter runs before the latest record is selected, so a termination can be missed;
    `caregiver_reports.find_missed_revocations` lists the affected cases.
    """
    return primary_records(feed, rules).filter(is_eligible(rules))


def stage_records(records: DataFrame) -> DataFrame:
    """Conform records to the staging schema used before the EDIPI lookup."""
    return conform(records, CAREGIVER_RECORD, batch_cd=lit(BATCH_CODE))


def get_latest_per_case(records: DataFrame) -> DataFrame:
    """Return the distinct latest records per caregiver and veteran, with their ``copy_count``."""
    latest_records = latest(
        records.select(*CASE, *STATUS_COLUMNS, CREATED_DATE_COLUMN),
        CASE,
        CREATED_DATE_COLUMN,
    )
    return deduplicate_with_count(latest_records, "copy_count")


def deduplicate_and_flag_latest(records: DataFrame) -> DataFrame:
    """Deduplicate records, add ``copy_count`` and ``files``, and flag the latest per case."""
    deduplicated = records.groupBy(*CASE, *STATUS_COLUMNS, CREATED_DATE_COLUMN).agg(
        count("*").alias("copy_count"), collect_set("file_path").alias("files")
    )
    deduplicated = enable_shuffle_reuse(deduplicated)
    latest_times = deduplicated.groupBy(*CASE).agg(
        F.max(CREATED_DATE_COLUMN).alias("newest")
    )
    is_latest = col(CREATED_DATE_COLUMN).eqNullSafe(col("newest"))
    return lookup(deduplicated, latest_times, CASE, null_safe=True).withColumn(
        "newest", is_latest
    )


def get_effective_records(records: DataFrame, rules: Rules) -> DataFrame:
    """Return the latest records of each caregiver's open cases, or of all cases if none is open."""
    latest_records = latest(
        records.select(*CASE, *STATUS_COLUMNS, CREATED_DATE_COLUMN),
        CASE,
        CREATED_DATE_COLUMN,
    )
    flagged_records = enable_shuffle_reuse(
        latest_records.withColumn("is_open", is_true(is_eligible(rules)))
    )
    return latest(flagged_records, ["icn"], "is_open").drop("is_open")


def _join_edipi_owners(
    records: DataFrame, owners: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build one table row per record and EDIPI its caregiver owns, keeping ``extra_columns``."""
    matched = join_on(records, owners, ["icn"])
    schema = extend_schema(
        CAREGIVER_TABLE,
        **{name: records.schema[name].dataType for name in extra_columns}
    )
    return conform(
        matched,
        schema,
        batch_cd=lit(BATCH_CODE),
        **{EVENT_TIME_COLUMN: col(CREATED_DATE_COLUMN)}
    )


def build_initial_rows(roster: DataFrame, owners: DataFrame, rules: Rules) -> DataFrame:
    """Build the initial load from the roster's eligible cases, regardless of applicant type."""
    return _join_edipi_owners(
        normalize_roster(roster, rules).filter(is_eligible(rules)), owners
    )


def updates(
    records: DataFrame, owners: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Build merge source rows from each caregiver's latest records across all their veterans.

    Any ``per`` columns are added to the grouping key and retained in the output.
    """
    latest_records = latest(
        records.select(*per, *CASE, *STATUS_COLUMNS, CREATED_DATE_COLUMN),
        [*per, "icn"],
        CREATED_DATE_COLUMN,
    )
    return _join_edipi_owners(latest_records.distinct(), owners, per)


def build_updates_by_file(
    records: DataFrame, owners: DataFrame, file_listing: DataFrame
) -> DataFrame:
    """Build per-file `updates` from the output of `deduplicate_and_flag_latest`.

    Adds ``landed``, a sort key for ordering the updates by file arrival.
    """
    landing_key = struct("modification_time", "file_path")
    records = records.withColumn("file_path", explode("files"))
    file_records = join_on(records, file_listing, ["file_path"]).withColumn(
        "landed", landing_key
    )
    return updates(file_records, owners, per=["landed"])


def deduplicate_by_edipi(df: DataFrame) -> DataFrame:
    """Keep the highest-ranked row by `PRECEDENCE_COLUMNS` for each non-null EDIPI."""
    deduplicated = get_max_row_per_key(
        df.dropna(subset="edipi"), ["edipi"], PRECEDENCE_COLUMNS
    )
    return conform(deduplicated, CAREGIVER_TABLE, batch_cd=lit(BATCH_CODE))


def build_deduplicated_updates(records: DataFrame, owners: DataFrame) -> DataFrame:
    """Build exactly one update per EDIPI to prevent merge conflicts."""
    latest_records = get_max_row_per_key(
        records, ["icn"], [CREATED_DATE_COLUMN, *STATUS_COLUMNS]
    )
    return deduplicate_by_edipi(_join_edipi_owners(latest_records, owners))
