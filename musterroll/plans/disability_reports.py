"""Input data quality reports and merge previews for the disability job."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lag,
    least,
    lit,
    trim,
    upper,
    when,
)

from musterroll.functions.parsing import calendar_date, to_int, to_long
from musterroll.functions.records import is_true, pad_percentage
from musterroll.operators.joins import fan_out, found_in, join_on, lookup
from musterroll.operators.latest import deduplicate_with_count, get_max_row_per_key
from musterroll.operators.reuse import enable_shuffle_reuse
from musterroll.operators.similarity import find_similar_pairs
from musterroll.plans.disability import PARTICIPANT_COLUMN
from musterroll.schemas import PERCENTAGE_COLUMN
from musterroll.sources.scratch import ScratchFolder, materialize


def compute_join_fanout(
    participants: DataFrame, identities: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Find roster participants who do not have exactly one row in each initial load input.

    ``output_rows`` is the number of rows the load would write, computed without running the joins.
    """
    sources = {
        "roster_rows": participants,
        "identity_rows": identities.dropna(subset=PARTICIPANT_COLUMN),
        "rating_rows": ratings.dropna(subset=PARTICIPANT_COLUMN),
    }
    roster_keys, identity_keys, rating_keys = (
        df.select(PARTICIPANT_COLUMN, lit(name).alias("source"))
        for name, df in sources.items()
    )
    counts = (
        roster_keys.unionByName(identity_keys)
        .unionByName(rating_keys)
        .groupBy(PARTICIPANT_COLUMN)
        .agg(*(count_if(col("source") == name).alias(name) for name in sources))
    )
    is_not_one_to_one = (least(*sources) != 1) | (greatest(*sources) != 1)
    fanout_factor = greatest("identity_rows", lit(1)) * greatest("rating_rows", lit(1))
    return counts.filter((col("roster_rows") > 0) & is_not_one_to_one).withColumn(
        "output_rows", col("roster_rows") * fanout_factor
    )


def preview_merge(
    latest_ratings: DataFrame, identities: DataFrame, table: DataFrame
) -> DataFrame:
    """Preview the merge outcome of each update built from one file's latest untied ratings."""
    updates = fan_out(latest_ratings, identities, [PARTICIPANT_COLUMN]).select(
        PARTICIPANT_COLUMN,
        "edipi",
        pad_percentage(col("percentage")).alias("new_percentage"),
        col("pt_indicator").alias("new_pt_indicator"),
    )
    updates = enable_shuffle_reuse(updates)
    old_values = array(PERCENTAGE_COLUMN, "pt_indicator")
    new_values = array("new_percentage", "new_pt_indicator")
    stored_summary = table.groupBy("edipi").agg(
        count("*").alias("stored_rows"),
        F.min(old_values).alias("least"),
        F.max(old_values).alias("greatest"),
    )
    update_counts = deduplicate_with_count(updates.select("edipi"), "claims")
    outcome = (
        when(isnull("edipi"), "insert_without_key")
        .when(isnull("stored_rows"), "insert")
        .when(col("claims") > 1, "conflict")
        .when(
            (col("least") == new_values) & (col("greatest") == new_values), "unchanged"
        )
        .otherwise("update")
    )
    return lookup(
        updates, update_counts.join(stored_summary, "edipi"), ["edipi"]
    ).select(
        PARTICIPANT_COLUMN,
        "edipi",
        outcome.alias("outcome"),
        coalesce("stored_rows", lit(0)).alias("stored_rows"),
        col("greatest")[0].alias("old_percentage"),
        "new_percentage",
        "new_pt_indicator",
    )


def find_rating_changes(latest_ratings: DataFrame) -> DataFrame:
    """Find latest untied ratings that differ from the participant's rating in their previous file.

    A participant has at most one such rating per file, which bounds the window partition size.
    """
    participant_window = Window.partitionBy(PARTICIPANT_COLUMN).orderBy("file_date")
    columns = [col(PARTICIPANT_COLUMN)]
    for name in ("file_date", "percentage", "pt_indicator"):
        columns += [
            col(name),
            lag(name).over(participant_window).alias(f"previous_{name}"),
        ]
    same_percentage = col("percentage").eqNullSafe(col("previous_percentage"))
    same_indicator = col("pt_indicator").eqNullSafe(col("previous_pt_indicator"))
    ratings_with_previous = latest_ratings.select(*columns).dropna(
        subset="previous_file_date"
    )
    return ratings_with_previous.filter(~(same_percentage & same_indicator))


def find_source_mismatches(
    rating_lines: DataFrame, monthly_ratings: DataFrame
) -> DataFrame:
    """Find rating lines whose values differ from one monthly file. Nulls are not mismatches."""

    def prefix_rating_columns(source: str, df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed(
            {
                "percentage": f"{source}_percentage",
                "pt_indicator": f"{source}_indicator",
            }
        )

    joined = join_on(
        prefix_rating_columns("rating", rating_lines),
        prefix_rating_columns("monthly", monthly_ratings),
        [PARTICIPANT_COLUMN],
    )
    percentage_differs = col("rating_percentage") != col("monthly_percentage")
    indicator_differs = col("rating_indicator") != col("monthly_indicator")
    differs_in = when(percentage_differs & indicator_differs, "both").when(
        percentage_differs, "percentage"
    )
    return joined.filter(percentage_differs | indicator_differs).select(
        "line_no",
        PARTICIPANT_COLUMN,
        "rating_percentage",
        "monthly_percentage",
        "rating_indicator",
        "monthly_indicator",
        differs_in.otherwise("indicator").alias("differs_in"),
    )


def find_deceased_in_table(
    raw_df: DataFrame, identities: DataFrame, table: DataFrame
) -> DataFrame:
    """Find participants still in the table whose latest monthly file has a date of death."""
    records = raw_df.select(
        to_long(col("ptcpnt_id")).alias(PARTICIPANT_COLUMN),
        "file_date",
        calendar_date(to_int(col("date_of_death"))).alias("date_of_death"),
    )
    latest_records = get_max_row_per_key(
        records, [PARTICIPANT_COLUMN], ["file_date", "date_of_death"]
    )
    persons = identities.select(PARTICIPANT_COLUMN, "icn").distinct()
    deceased = join_on(persons, latest_records.dropna(), [PARTICIPANT_COLUMN])
    return join_on(
        deceased, deduplicate_with_count(table.select("icn"), "stored_rows"), ["icn"]
    )


def duplicate_participants(raw_df: DataFrame) -> DataFrame:
    """Find participant pairs with the same birth date and postal code and a fuzzy name match."""
    blocking_keys = ["date_of_birth", "addrs_zip_prefix_nbr"]
    name_columns = ["last_nm", "first_nm"]
    records = raw_df.select(
        to_long(col("ptcpnt_id")).alias(PARTICIPANT_COLUMN),
        *blocking_keys,
        *(upper(trim(name)).alias(name) for name in name_columns),
        "vet_ssn_nbr",
    ).dropna(subset=[PARTICIPANT_COLUMN, *blocking_keys, *name_columns])
    blocks = records.groupBy(*blocking_keys).agg(
        (F.min(PARTICIPANT_COLUMN) < F.max(PARTICIPANT_COLUMN)).alias("mixed")
    )

    pair_ids = col("one")[PARTICIPANT_COLUMN], col("other")[PARTICIPANT_COLUMN]
    same_ssn = is_true(col("one.vet_ssn_nbr") == col("other.vet_ssn_nbr"))
    with ScratchFolder(raw_df.sparkSession, "suspects") as scratch:
        candidates = scratch.save(
            found_in(records, blocks.filter("mixed"), blocking_keys).distinct()
        )
        pairs = (
            find_similar_pairs(
                candidates, PARTICIPANT_COLUMN, blocking_keys, name_columns
            )
            .groupBy(
                least(*pair_ids).alias("participant_a"),
                greatest(*pair_ids).alias("participant_b"),
            )
            .agg(
                F.min("distance").alias("name_distance"),
                bool_or(same_ssn).alias("same_ssn"),
            )
        )
        return materialize(pairs, "duplicate-participants")
