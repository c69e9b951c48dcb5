"""The state of each link in the association log.

A link associates a person with an identifier at a site; these three key columns use null-safe
equality. The log contains every delivered version of a link. The latest version determines its
state, so a deletion supersedes all earlier active versions. If versions tie for latest, the link
is current when any of them is active.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from musterroll.config import Rules
from musterroll.functions.records import is_active_link, is_true
from musterroll.operators.ambiguity import (
    drop_ambiguous,
    find_duplicates,
    find_shared_keys,
)
from musterroll.operators.joins import lookup, flag_key_exists
from musterroll.operators.latest import latest
from musterroll.operators.reuse import enable_shuffle_reuse
from musterroll.operators.timeline import compute_state_runs

# Spark sorts fastest when the leading column has high cardinality, so the site is never first.
LINK_KEY = ("icn", "site_sid", "site_identifier")
PERSON_SITE_KEY = ("icn", "site_sid")
IDENTIFIER_SITE_KEY = ("site_identifier", "site_sid")


def filter_identity_sites(df: DataFrame, rules: Rules) -> DataFrame:
    """Keep only rows from the main identifier systems."""
    return df.filter(col("site_sid").isin(*rules.identity_sites))


def latest_version_matches(
    condition: Column, version_filter: Column | None = None
) -> Column:
    """Build an aggregate testing if any version with the latest ``modified_at`` meets ``condition``.

    ``version_filter`` restricts the versions considered. Comparing two maxima instead of ranking
    allows partial aggregation, which reduces a very long history to one row before the shuffle.
    """
    version_filter = lit(True) if version_filter is None else version_filter
    is_match = is_true(version_filter & condition)
    latest_at, latest_match_at = (
        F.max(when(predicate, col("modified_at")))
        for predicate in (version_filter, is_match)
    )
    return latest_at.eqNullSafe(latest_match_at) & bool_or(is_match)


def link_states(log: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per link, with ``last_modified``, ``is_current`` and any ``extra_aggs``."""
    return log.groupBy(*LINK_KEY).agg(
        F.max("modified_at").alias("last_modified"),
        latest_version_matches(is_active_link()).alias("is_current"),
        *extra_aggs,
    )


def combine_states(states: DataFrame) -> DataFrame:
    """Merge partial `link_states` results into one state per link."""
    versions = states.withColumnRenamed("last_modified", "modified_at")
    return versions.groupBy(*LINK_KEY).agg(
        F.max("modified_at").alias("last_modified"),
        latest_version_matches(col("is_current")).alias("is_current"),
    )


def current_links(log: DataFrame) -> DataFrame:
    """Return the links whose latest version is active, with ``last_modified``."""
    return link_states(log).filter("is_current").drop("is_current")


def get_last_active_links(log: DataFrame) -> DataFrame:
    """Return every link that was ever active, with its last active timestamp and current state."""
    states = link_states(
        log,
        bool_or(is_active_link()).alias("ever_active"),
        F.max(when(is_true(is_active_link()), col("modified_at"))).alias(
            "last_active_at"
        ),
    )
    return states.filter("ever_active").select(
        *LINK_KEY,
        "last_active_at",
        "last_modified",
        col("is_current").alias("still_current"),
    )


def with_institution(links: DataFrame, institutions: DataFrame) -> DataFrame:
    """Add each link's institution code, or null if its site is not in ``institutions``."""
    joined = lookup(links, institutions, ["site_sid"])
    return joined.select(*LINK_KEY, "institution_code", "last_modified")


def filter_unambiguous(links: DataFrame) -> DataFrame:
    """Keep only links that are one-to-one between person and identifier at their site."""
    return drop_ambiguous(links, IDENTIFIER_SITE_KEY, PERSON_SITE_KEY)


def find_persons_with_many_identifiers(links: DataFrame) -> DataFrame:
    """Find persons with multiple links at the same site."""
    last_modified = F.max("last_modified").alias("last_modified")
    return find_duplicates(links, PERSON_SITE_KEY, "link_count", last_modified)


def find_identifiers_with_many_persons(links: DataFrame) -> DataFrame:
    """Find identifiers with multiple links at the same site, with their minimum and maximum ICN."""
    icn_bounds = F.min("icn").alias("min_icn"), F.max("icn").alias("max_icn")
    return find_duplicates(
        links, ["site_sid", "site_identifier"], "link_count", *icn_bounds
    )


def build_crosswalk(log: DataFrame) -> DataFrame:
    """Build one row per person, listing all their current links as 'site=identifier|...'.

    Each list is built in chunks, one per site and identifier prefix, which are sorted and
    concatenated in separate tasks. The final aggregation handles only the chunk strings.
    """

    def concat_sorted(*sort_cols: str) -> Column:
        sorted_entries = sort_array(collect_list(struct(*sort_cols, "identifiers")))
        return array_join(sorted_entries["identifiers"], "|").alias("identifiers")

    entries = current_links(log.dropna(subset=LINK_KEY)).withColumns(
        {
            "identifiers": concat_ws("=", "site_sid", "site_identifier"),
            "stretch": substring("site_identifier", 1, 3),
        }
    )
    chunks = entries.groupBy("icn", "site_sid", "stretch").agg(
        count("*").alias("link_count"),
        concat_sorted(),
        F.max("last_modified").alias("last_modified"),
    )
    return chunks.groupBy("icn").agg(
        F.sum("link_count").alias("link_count"),
        size(collect_set("site_sid")).cast("long").alias("site_count"),
        concat_sorted("site_sid", "stretch"),
        F.max("last_modified").alias("last_modified"),
    )


def count_delivered_rows(log: DataFrame) -> Column:
    """Build a row count aggregate for ``log``, weighting compacted rows by ``delivery_count``."""
    if "delivery_count" in log.columns:
        return F.sum(coalesce("delivery_count", lit(1)))
    return count("*")


def compacted(log: DataFrame) -> DataFrame:
    """Compact the log to each link's latest versions, deduplicated and with a delivery count.

    Deletions are kept, so every link has the same state as in the full log.
    """
    versions = log.groupBy(
        *LINK_KEY, "active_code", "op_code", "pow_flag", "edipi", "modified_at"
    ).agg(
        F.max("ingested_at").alias("ingested_at"),
        count_delivered_rows(log).alias("delivery_count"),
    )
    return latest(enable_shuffle_reuse(versions), LINK_KEY, "modified_at")


def build_validity_intervals(log: DataFrame) -> DataFrame:
    """Build each link's history as contiguous, alternating active and inactive intervals."""
    events = (
        log.dropna(subset="modified_at")
        .groupBy(*LINK_KEY, "modified_at")
        .agg(bool_or(is_true(is_active_link())).alias("is_active"))
    )
    return compute_state_runs(events, LINK_KEY, "modified_at", "is_active").select(
        *LINK_KEY,
        col("run_start").alias("valid_from"),
        col("run_end").alias("valid_to"),
        "is_active",
        col("run_length").alias("version_count"),
    )


def summarize_site_quality(log: DataFrame, institutions: DataFrame) -> DataFrame:
    """Count rows, links, ambiguous and incomplete links, and persons, per site and in total."""
    per_person = enable_shuffle_reuse(_count_links_per_person(log))
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in per_person.columns
        if name not in PERSON_SITE_KEY
    ]
    active_icn = when(col("current_links") > 0, col("icn"))
    per_site = per_person.groupBy("site_sid").agg(
        *sums, count(active_icn).alias("person_count")
    )
    totals = per_person.agg(*sums, count_distinct(active_icn).alias("person_count"))
    return (
        per_site.join(institutions, "site_sid", "left")
        .select(
            lit(False).alias("is_total"),
            "site_sid",
            "institution_code",
            *totals.columns,
        )
        .unionByName(totals.withColumn("is_total", lit(True)), allowMissingColumns=True)
    )


def _count_links_per_person(log: DataFrame) -> DataFrame:
    states = enable_shuffle_reuse(
        link_states(log, count("*").alias("row_count")).drop("last_modified")
    )
    is_current = col("is_current")
    shared_keys = find_shared_keys(states.filter(is_current), IDENTIFIER_SITE_KEY)

    has_person_and_site = col("icn").isNotNull() & col("site_sid").isNotNull()
    current_count = count_if(is_current)
    shared_count = count_if(is_current & col("shared"))
    ambiguous_count = when(
        has_person_and_site & (current_count > 1), current_count
    ).otherwise(shared_count)
    is_incomplete = is_current & (~has_person_and_site | isnull("site_identifier"))
    return (
        flag_key_exists(states, shared_keys, IDENTIFIER_SITE_KEY, "shared")
        .groupBy(*PERSON_SITE_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("link_count"),
            current_count.alias("current_links"),
            ambiguous_count.alias("ambiguous_links"),
            count_if(is_incomplete).alias("incomplete_links"),
        )
    )
