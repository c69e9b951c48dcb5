"""Reports on records the caregiver job drops, blocks or misses, and on case history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    least,
    lit,
    struct,
    when,
)

from musterroll.config import Rules
from musterroll.functions.records import (
    is_eligible,
    is_primary,
    is_true,
    is_well_formed_icn,
)
from musterroll.functions.times import seconds_between
from musterroll.operators.ambiguity import find_duplicates
from musterroll.operators.joins import found_in, join_on, lookup, flag_key_exists
from musterroll.operators.latest import (
    deduplicate_with_count,
    get_max_row_per_key,
    latest,
)
from musterroll.operators.reuse import enable_shuffle_reuse
from musterroll.operators.timeline import as_of, compute_state_runs
from musterroll.plans import edipi
from musterroll.plans.caregivers import (
    CASE,
    CREATED_DATE_COLUMN,
    eligible_records,
    normalize_feed,
    normalize_roster,
)
from musterroll.schemas import EVENT_TIME_COLUMN, PERCENTAGE_COLUMN

# Case statuses used in report filters.
APPROVED, DENIED = "Approved", "Denied"

_SECONDS_PER_DAY = 86_400


def _get_persons_with_edipi(association_log: DataFrame, rules: Rules) -> DataFrame:
    """Return the distinct ICNs that own a non-null EDIPI."""
    return edipi.get_owners(association_log, rules).dropna().select("icn").distinct()


def reconcile_feed(
    feed: DataFrame, association_log: DataFrame, rules: Rules
) -> DataFrame:
    """Count the usable rows and the rows dropped at each job step, per feed file."""
    latest_times = (
        eligible_records(feed, rules)
        .groupBy("icn")
        .agg(F.max(CREATED_DATE_COLUMN).alias("newest"))
    )
    matched_caregivers = latest_times.join(
        _get_persons_with_edipi(association_log, rules), "icn"
    )
    enriched_feed = lookup(
        normalize_feed(feed),
        matched_caregivers.withColumn("has_edipi", lit(True)),
        ["icn"],
    )

    outcome_conditions = {
        "not_primary": ~is_true(is_primary(rules)),
        "not_eligible": ~is_true(is_eligible(rules)),
        "no_edipi": isnull("has_edipi"),
        "superseded": ~col(CREATED_DATE_COLUMN).eqNullSafe(col("newest")),
        "usable": lit(True),
    }
    outcome = coalesce(
        *(when(condition, name) for name, condition in outcome_conditions.items())
    )
    counts = (count_if(col("fate") == name).alias(name) for name in outcome_conditions)
    by_file = enriched_feed.withColumn("fate", outcome).groupBy("file_path")
    return by_file.agg(count("*").alias("row_count"), *counts)


def find_merge_conflicts(updates: DataFrame, table: DataFrame) -> DataFrame:
    """Find EDIPIs with multiple updates: existing keys block the merge, new ones add duplicates."""
    caregiver_count = count_distinct("icn").alias("caregiver_count")
    return (
        find_duplicates(
            updates.dropna(subset="edipi"), ["edipi"], "update_count", caregiver_count
        )
        .join(
            deduplicate_with_count(table.select("edipi"), "stored_rows"),
            "edipi",
            "left",
        )
        .fillna(0, "stored_rows")
        .withColumn("blocks_merge", col("stored_rows") > 0)
    )


def find_caregivers_without_edipi(
    feed: DataFrame, association_log: DataFrame, rules: Rules
) -> DataFrame:
    """Find eligible caregivers excluded from the table by a missing EDIPI, with the reason."""
    has_edipi_report = is_true(edipi.is_edipi_report(rules) & col("edipi").isNotNull())
    persons = association_log.groupBy("icn").agg(
        bool_or(has_edipi_report).alias("was_reported")
    )
    reason = (
        when(~is_well_formed_icn(col("icn")), "malformed_icn")
        .when(isnull("was_reported"), "unknown_person")
        .when(col("was_reported"), "edipi_taken")
        .otherwise("no_edipi")
    )
    return (
        eligible_records(feed, rules)
        .groupBy("icn")
        .agg(
            count("*").alias("row_count"),
            F.max(CREATED_DATE_COLUMN).alias("last_created"),
        )
        .join(_get_persons_with_edipi(association_log, rules), "icn", "left_anti")
        .join(persons, "icn", "left")
        .select("icn", reason.alias("reason"), "row_count", "last_created")
    )


def find_missed_revocations(
    feed: DataFrame, table: DataFrame, rules: Rules
) -> DataFrame:
    """Find cases that ended after their last eligible record, leaving that record in the table."""
    cases = (
        normalize_feed(feed)
        .filter(is_primary(rules))
        .dropna(subset=["icn", CREATED_DATE_COLUMN])
    )
    eligible = is_true(is_eligible(rules))
    termination = struct(
        col(CREATED_DATE_COLUMN).alias("ended_at"),
        col("status_termination_date").alias("ended_on"),
        col("status").alias("ended_status"),
    )
    missed_revocations = (
        cases.groupBy(*CASE)
        .agg(
            F.max(when(eligible, col(CREATED_DATE_COLUMN))).alias("last_eligible_at"),
            F.max(when(~eligible, termination)).alias("last"),
        )
        .filter(col("last.ended_at") > col("last_eligible_at"))
        .select(
            *CASE,
            "last_eligible_at",
            "last.ended_at",
            "last.ended_status",
            "last.ended_on",
        )
    )
    approved = table.filter(col("status") == APPROVED)
    return flag_key_exists(missed_revocations, approved, ["icn"], "stored_as_approved")


def get_edipi_as_of(
    feed: DataFrame, association_log: DataFrame, rules: Rules
) -> DataFrame:
    """Return each caregiver's EDIPI as of each record time, along with their latest EDIPI."""
    records = (
        normalize_feed(feed)
        .select("icn", col(CREATED_DATE_COLUMN).alias("created_date"))
        .dropna()
    )
    edipi_reports = (
        edipi.reports(association_log, rules)
        .dropna()
        .withColumnRenamed("ingested_at", "known_at")
    )
    edipi_reports = enable_shuffle_reuse(
        found_in(edipi_reports, records, ["icn"]).distinct()
    )
    latest_edipis = edipi_reports.groupBy("icn").agg(
        F.max(struct("known_at", "edipi"))["edipi"].alias("latest_edipi")
    )
    as_of_matches = as_of(records, edipi_reports, ["icn"], "created_date", "known_at")
    return lookup(as_of_matches, latest_edipis, ["icn"]).select(
        "icn", "created_date", "edipi", "known_at", "latest_edipi"
    )


def compute_eligibility_spells(
    roster: DataFrame, feed: DataFrame, rules: Rules
) -> DataFrame:
    """Compute each caregiver's continuous coverage spells across veterans, up to the run date.

    The window runs over distinct start dates, so its partition size is bounded by the number of
    calendar days, regardless of how many cases a caregiver has.
    """
    cases = normalize_feed(feed).unionByName(
        normalize_roster(roster, rules), allowMissingColumns=True
    )
    periods = enable_shuffle_reuse(
        latest(cases.dropna(subset="icn"), CASE, CREATED_DATE_COLUMN)
        .filter(~col("status").eqNullSafe(DENIED))
        .select(
            *CASE,
            col("status_begin_date").alias("start"),
            least("status_termination_date", lit(rules.run_date)).alias("end"),
        )
        .filter(col("start") <= col("end"))
        .distinct()
    )
    caregiver_window = Window.partitionBy("icn").orderBy("start")
    covered_until = F.max("end").over(
        caregiver_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spell_start = F.max(when(~col("goes_on"), col("start"))).over(caregiver_window)
    spell_by_start_date = (
        periods.groupBy("icn", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("goes_on", is_true(datediff("start", covered_until) <= 1))
        .select("icn", "start", spell_start.alias("spell_start"))
    )
    return (
        join_on(periods, spell_by_start_date, ["icn", "start"])
        .groupBy("icn", "spell_start")
        .agg(
            F.max("end").alias("spell_end"),
            (datediff(F.max("end"), "spell_start") + 1).alias("day_count"),
            count_distinct(struct("veteran_icn")).alias("case_count"),
        )
    )


def summarize_veteran_coverage(
    roster: DataFrame, feed: DataFrame, disability: DataFrame, rules: Rules
) -> DataFrame:
    """Return the open case counts and latest rating for each veteran with an open case."""
    cases = normalize_feed(feed).unionByName(
        normalize_roster(roster, rules), allowMissingColumns=True
    )
    is_open = is_true(is_eligible(rules))
    flagged_cases = cases.dropna(subset=CASE).withColumns(
        {"is_open": is_open, "is_primary": is_true(is_open & is_primary(rules))}
    )
    veterans = (
        get_max_row_per_key(
            flagged_cases, CASE, [CREATED_DATE_COLUMN, "is_open", "is_primary"]
        )
        .filter("is_open")
        .groupBy("veteran_icn")
        .agg(
            count("*").alias("caregiver_count"),
            count_if("is_primary").alias("primary_count"),
        )
    )
    ratings = get_max_row_per_key(
        disability, ["icn"], [EVENT_TIME_COLUMN, PERCENTAGE_COLUMN]
    ).select(
        col("icn").alias("veteran_icn"),
        lit(True).alias("has_disability_record"),
        col(PERCENTAGE_COLUMN).alias("percentage"),
    )
    return veterans.join(ratings, "veteran_icn", "left").fillna(False)


def summarize_status_transitions(feed: DataFrame) -> DataFrame:
    """Count each case status transition and compute the mean days spent in the prior status."""
    cases = normalize_feed(feed).dropna(subset=[*CASE, "status", CREATED_DATE_COLUMN])
    status_events = cases.groupBy(*CASE, CREATED_DATE_COLUMN).agg(
        F.max("status").alias("status")
    )
    status_runs = compute_state_runs(
        status_events, CASE, CREATED_DATE_COLUMN, "status"
    ).dropna(subset="next_state")
    mean_seconds = avg(seconds_between(col("run_start"), col("run_end")))
    return status_runs.groupBy(
        col("status").alias("from_status"), col("next_state").alias("to_status")
    ).agg(
        count("*").alias("transition_count"),
        count_distinct(*CASE).alias("case_count"),
        (mean_seconds.cast("double") / _SECONDS_PER_DAY).alias("mean_days"),
    )
