"""Build the disability table from the participant roster, rating file and monthly files.

The sources format participant IDs differently ('007', ' 7', 7), so the ID is always cast to a
number before it is used as a join key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from musterroll.config import Rules
from musterroll.functions.parsing import to_int, to_long, to_text
from musterroll.functions.records import is_true, pad_percentage
from musterroll.functions.times import timestamp_literal
from musterroll.operators.ambiguity import drop_ambiguous
from musterroll.operators.conform import conform
from musterroll.operators.joins import fan_out, lookup, flag_key_exists
from musterroll.operators.latest import (
    get_max_row_per_key,
    latest,
    get_latest_ties,
    get_latest_without_ties,
)
from musterroll.schemas import DISABILITY_TABLE, EVENT_TIME_COLUMN, PERCENTAGE_COLUMN

# Identifies disability table rows to the partner.
BATCH_CODE = "SCD"

PARTICIPANT_COLUMN = "participant_id"
RATING_KEY = (PARTICIPANT_COLUMN, "file_date")

# Deduplication keeps each person's row that sorts highest by these columns.
_PRECEDENCE_COLUMNS = (
    EVENT_TIME_COLUMN,
    "status_last_update",
    PERCENTAGE_COLUMN,
    "pt_indicator",
    "icn",
    "batch_cd",
    "individual_unemployability",
    "status_begin_date",
    "status_termination_date",
    "edipi",
)


def get_roster_participants(roster: DataFrame) -> DataFrame:
    """Return the participant ID of each roster row."""
    return roster.select(to_long(col("ptcpnt_vet_id")).alias(PARTICIPANT_COLUMN))


def get_identified_participants(identities: DataFrame) -> DataFrame:
    """Return the participant ID, ``edipi`` and ``icn`` of each identity row."""
    return identities.select(
        to_long(col(PARTICIPANT_COLUMN)).alias(PARTICIPANT_COLUMN), "edipi", "icn"
    )


def parse_file_ratings(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse the rating from the raw fields of each rating file line."""
    return raw_df.select(
        *extra_columns,
        to_long(col(PARTICIPANT_COLUMN)).alias(PARTICIPANT_COLUMN),
        to_int(col("combnd_degree_pct")).alias("percentage"),
        to_text(col("pt_35_flag")).alias("pt_indicator"),
    )


def parse_monthly_ratings(raw_df: DataFrame) -> DataFrame:
    """Parse the rating from the raw fields of each monthly file row."""
    return raw_df.select(
        "file_date",
        to_long(col("ptcpnt_id")).alias(PARTICIPANT_COLUMN),
        to_int(col("cmbned_degree_dsblty")).alias("percentage"),
        to_int(col("dsbl_dtr_dt")).alias("rating_date"),
        col("dsbl_typ_cd").alias("pt_indicator"),
    )


def get_latest_untied_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per non-null participant ID and file.

    If the latest ratings tie, none is returned, even when they are exact duplicates.
    """
    return get_latest_without_ties(
        ratings.dropna(subset=PARTICIPANT_COLUMN), RATING_KEY, "rating_date"
    )


def get_tied_ratings(ratings: DataFrame) -> DataFrame:
    """Return the tied ratings that `get_latest_untied_ratings` rejects."""
    return get_latest_ties(
        ratings.dropna(subset=PARTICIPANT_COLUMN), RATING_KEY, "rating_date"
    )


def get_accepted_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest untied ratings, plus each file's latest null-ID rows even if tied."""
    null_id_ratings = latest(
        ratings.filter(isnull(PARTICIPANT_COLUMN)), ["file_date"], "rating_date"
    )
    return get_latest_untied_ratings(ratings).unionByName(null_id_ratings)


def _to_table_rows(ratings: DataFrame) -> DataFrame:
    percentage = {PERCENTAGE_COLUMN: pad_percentage(col("percentage"))}
    return conform(ratings, DISABILITY_TABLE, batch_cd=lit(BATCH_CODE), **percentage)


def build_initial_rows(
    participants: DataFrame, identities: DataFrame, ratings: DataFrame, rules: Rules
) -> DataFrame:
    """Build the initial load by joining each roster row to all of its identities and ratings."""
    joined = fan_out(
        fan_out(participants, identities, [PARTICIPANT_COLUMN]),
        ratings,
        [PARTICIPANT_COLUMN],
    )
    return _to_table_rows(
        joined.withColumn(
            EVENT_TIME_COLUMN, timestamp_literal(rules.disability_roster_date)
        )
    )


def updates(accepted_ratings: DataFrame, identities: DataFrame) -> DataFrame:
    """Build one merge source row per accepted rating and identity, with file date as event time."""
    joined = fan_out(accepted_ratings, identities, [PARTICIPANT_COLUMN])
    return _to_table_rows(
        joined.withColumnsRenamed(
            {"file_date": EVENT_TIME_COLUMN, "rating_date": "status_last_update"}
        )
    )


def flag_outdated(updates: DataFrame, table: DataFrame) -> DataFrame:
    """Flag an update as ``outdated`` if a stored row with the same EDIPI has a later event time."""
    latest_stored_times = table.groupBy("edipi").agg(
        F.max(EVENT_TIME_COLUMN).alias("outdated")
    )
    is_outdated = is_true(col("outdated") > col(EVENT_TIME_COLUMN))
    return lookup(updates, latest_stored_times, ["edipi"]).withColumn(
        "outdated", is_outdated
    )


def release_quarantined_ratings(table: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Update each quarantined EDIPI with the latest rating from its latest file, unless tied.

    Adds each row's ``outcome``: 'kept', 'superseded' by a later month, 'held' or 'released'.
    """
    recency = struct(
        EVENT_TIME_COLUMN, to_int(col("status_last_update")).alias("rating_date")
    )
    row_struct = struct(*table.columns)
    candidates = quarantine.groupBy("edipi", recency.alias("recency")).agg(
        (F.min(row_struct) != F.max(row_struct)).alias("tied"),
        F.max(row_struct).alias("leader"),
    )
    latest_candidates = get_max_row_per_key(
        candidates, ["edipi"], ["recency", "tied", "leader"]
    )
    outcome = (
        when(isnull("leader"), "kept")
        .when(col(EVENT_TIME_COLUMN) > col("leader")[EVENT_TIME_COLUMN], "superseded")
        .when(col("tied"), "held")
        .otherwise("released")
    )
    output_row = when(col("outcome") == "released", col("leader")).otherwise(row_struct)
    classified = lookup(table, latest_candidates, ["edipi"]).withColumn(
        "outcome", outcome
    )
    return classified.withColumn("row", output_row).select("row.*", "outcome")


def repair_keys(table: DataFrame, identities: DataFrame) -> DataFrame:
    """Backfill missing EDIPIs from the identity table where the match is unambiguous and unused.

    Adds each row's ``outcome``: 'keyed', 'unresolved', 'key_in_use' or 'repaired'.
    """
    pairs = identities.filter((col("icn") != "") & (col("edipi") != "")).select(
        "icn", "edipi"
    )
    unambiguous_pairs = drop_ambiguous(pairs.distinct(), ["icn"], ["edipi"])
    candidates = flag_key_exists(
        unambiguous_pairs, table, ["edipi"], "in_use"
    ).withColumnRenamed("edipi", "offered")
    outcome = (
        when(col("edipi").isNotNull(), "keyed")
        .when(isnull("offered"), "unresolved")
        .when(col("in_use"), "key_in_use")
        .otherwise("repaired")
    )
    repaired_edipi = coalesce("edipi", when(~col("in_use"), col("offered")))
    return (
        lookup(table, candidates, ["icn"])
        .withColumns({"edipi": repaired_edipi, "outcome": outcome})
        .select(*table.columns, "outcome")
    )


def deduplicate(table: DataFrame) -> DataFrame:
    """Keep the latest row per EDIPI, or per ICN if the EDIPI is null, and add ``removed_rows``.

    Rows with neither key cannot be attributed to a person, so only exact duplicates are removed.
    """
    is_edipi_null = isnull("edipi")
    dedup_key = struct(
        "edipi",
        when(is_edipi_null, col("icn")).alias("icn"),
        when(is_edipi_null & isnull("icn"), struct(*table.columns)).alias("content"),
    )
    removed_count = (count("*") - 1).alias("removed_rows")
    deduplicated = get_max_row_per_key(
        table.withColumn("person", dedup_key),
        ["person"],
        _PRECEDENCE_COLUMNS,
        removed_count,
    )
    return deduplicated.select(*table.columns, "removed_rows")
