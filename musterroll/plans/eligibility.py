"""Extracts of the caregiver and disability tables for the partner that checks eligibility."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, lit, struct, when

from musterroll.config import Rules
from musterroll.functions.records import is_eligible, is_true
from musterroll.functions.times import timestamp_literal
from musterroll.operators.conform import conform
from musterroll.operators.latest import latest
from musterroll.operators.merge import diff_rows
from musterroll.schemas import (
    DISABILITY_TABLE,
    EVENT_TIME_COLUMN,
    PERCENTAGE_COLUMN,
    TEXT,
    extend_schema,
)


def parse_since(since: datetime | date | str | None) -> datetime:
    """Parse the extract start time to UTC. It is required, as a wrong default would skip rows."""
    if since is None or not str(since).strip():
        raise ValueError("an extract needs the time since which rows are wanted")
    start = datetime.fromisoformat(str(since).strip())
    return start.astimezone(UTC).replace(tzinfo=None) if start.tzinfo else start


def filter_changed_since(table: DataFrame, since: datetime) -> DataFrame:
    """Return the rows created at or after ``since``."""
    return table.filter(col(EVENT_TIME_COLUMN) >= timestamp_literal(since))


def diff_versions(before: DataFrame, after: DataFrame, version: int) -> DataFrame:
    """Return each distinct row 'added' or 'removed' in a table ``version``, with its ``copies``."""
    count_delta = col("copies")
    return diff_rows(before, after, "copies").select(
        lit(version).cast("long").alias("version"),
        when(count_delta > 0, "added").otherwise("removed").alias("change"),
        F.abs(count_delta).alias("copies"),
        *after.columns,
    )


def combine_extracts(caregiver: DataFrame, disability: DataFrame) -> DataFrame:
    """Union both extracts using the disability table's string columns, adding ``source_table``."""
    schema = extend_schema(DISABILITY_TABLE, status=TEXT)
    caregiver_rows, disability_rows = (
        conform(df, schema).select(lit(name).alias("source_table"), "*")
        for name, df in {"caregiver": caregiver, "disability": disability}.items()
    )
    return caregiver_rows.unionByName(disability_rows)


def summarize_by_edipi(
    caregiver: DataFrame, disability: DataFrame, rules: Rules
) -> DataFrame:
    """Aggregate the latest rows from each of the two tables into one row per EDIPI."""
    common_columns = ("edipi", "icn", EVENT_TIME_COLUMN)
    rating = struct(col(PERCENTAGE_COLUMN).alias("percentage"), "pt_indicator")
    combined = caregiver.select(
        *common_columns, lit(False).alias("rated"), is_eligible(rules).alias("eligible")
    ).unionByName(
        disability.select(
            *common_columns, lit(True).alias("rated"), rating.alias("rating")
        ),
        allowMissingColumns=True,
    )
    latest_records = latest(
        combined.dropna(subset="edipi"), ["edipi", "rated"], EVENT_TIME_COLUMN
    )
    return latest_records.groupBy("edipi").agg(
        is_true(bool_or("eligible")).alias("is_caregiver"),
        bool_or("rated").alias("has_disability_record"),
        F.max("rating")["percentage"].alias("percentage"),
        F.max("rating")["pt_indicator"].alias("pt_indicator"),
        count_distinct("icn").alias("person_count"),
        F.max(EVENT_TIME_COLUMN).alias("last_event_at"),
    )
