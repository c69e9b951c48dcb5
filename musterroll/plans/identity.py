"""The identity table: one row per person, with their identifier in each main system.

An identifier is populated only if its link is one-to-one at its site. A wrong identifier would
assign one person's benefits to another, so ambiguous identifiers are left null.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from musterroll.config import Rules
from musterroll.functions.records import is_active_link, is_true
from musterroll.functions.times import timestamp_literal
from musterroll.operators.joins import found_in, lookup, missing_from
from musterroll.operators.merge import replace_keys, upsert_columns
from musterroll.operators.reuse import enable_shuffle_reuse
from musterroll.plans.links import (
    IDENTIFIER_SITE_KEY,
    LINK_KEY,
    combine_states,
    latest_version_matches,
)
from musterroll.schemas import IDENTITY_TABLE, TEXT
from musterroll.sources.scratch import ScratchFolder

IDENTIFIER_COLUMNS = tuple(name for name in IDENTITY_TABLE.names if name != "icn")

# Maps each identifier column to the site whose links populate it.
SiteMapping = Mapping[str, int]


class DuplicateInstitutionCodeError(ValueError):
    """Raised when identity sites share an institution code, giving a column multiple sources."""


def resolve_identifier_sites(institutions: DataFrame, rules: Rules) -> SiteMapping:
    """Map identifier columns to their configured sites, collecting one row per site."""
    site_rows = (
        institutions.filter(col("site_sid").isin(*rules.identity_sites))
        .dropna()
        .collect()
    )
    code_counts = Counter(row.institution_code for row in site_rows)
    duplicates = sorted(code for code, count in code_counts.items() if count > 1)
    if duplicates:
        raise DuplicateInstitutionCodeError(
            f"several identity sites have the code {duplicates[0]}"
        )
    return {
        rules.identifier_codes[row.institution_code]: row.site_sid
        for row in site_rows
        if row.institution_code in rules.identifier_codes
    }


def _build_identifier_aggregates(
    sites: SiteMapping, is_current: Column, is_unique: Column
) -> Iterator[Column]:
    """Yield a per-person aggregate for each identifier column.

    It returns the identifier matching ``is_unique`` if exactly one of the person's rows at the
    site matches ``is_current``, and null otherwise.
    """
    for name in IDENTIFIER_COLUMNS:
        at_site = col("site_sid") == lit(sites.get(name))
        has_one_link = col("icn").isNotNull() & (count_if(at_site & is_current) == 1)
        yield when(
            has_one_link, F.max(when(at_site & is_unique, col("site_identifier")))
        ).alias(name)


def build_identity_table(
    links: DataFrame, sites: SiteMapping, rivals: DataFrame | None = None
) -> DataFrame:
    """Build one row per person from current ``links``; null ICNs produce a single all-null row.

    If ``links`` covers only a subset of persons, ``rivals`` must contain every current link with
    one of their identifiers. Two aggregations avoid a join: the first finds identifiers with a
    single owner, and the second groups them with that owner's links.
    """
    links = enable_shuffle_reuse(links.select(*LINK_KEY))
    unique_identifiers = (
        (links if rivals is None else rivals)
        .groupBy(*IDENTIFIER_SITE_KEY)
        .agg(F.max("icn").alias("icn"), (F.count("*") == 1).alias("unshared"))
        .filter("unshared")
    )
    combined = links.withColumn("unshared", lit(False)).unionByName(unique_identifiers)
    is_unique = col("unshared")
    return combined.groupBy("icn").agg(
        *_build_identifier_aggregates(sites, ~is_unique, is_unique)
    )


def merge_identifiers(
    table: DataFrame, links: DataFrame, sites: SiteMapping
) -> DataFrame:
    """Upsert unambiguous ``links`` into the table's identifier columns. Nothing is deleted."""
    conditions = {
        name: col("site_sid") == lit(sites.get(name)) for name in IDENTIFIER_COLUMNS
    }
    return upsert_columns(table, links, "icn", "site_identifier", conditions)


def refresh_persons(
    table: DataFrame,
    states: DataFrame,
    changed_links: DataFrame,
    sites: SiteMapping,
    scratch: ScratchFolder,
) -> DataFrame:
    """Upsert or delete the persons affected by ``changed_links`` to match a full rebuild."""
    persons, rebuilt = rebuild_affected_persons(states, changed_links, sites, scratch)
    return replace_keys(table, rebuilt, ["icn"], touched=persons)


def rebuild_affected_persons(
    states: DataFrame,
    changed_links: DataFrame,
    sites: SiteMapping,
    scratch: ScratchFolder,
) -> tuple[DataFrame, DataFrame]:
    """Return the persons affected by ``changed_links`` and their rebuilt identity rows.

    A person is affected if they own a changed link or have ever had its identifier.
    ``states`` must cover the whole log, changes included, and may be a union of partial states.
    """

    def get_current_links(key_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return (
            combine_states(found_in(states, key_df, keys))
            .filter("is_current")
            .select(*LINK_KEY)
        )

    related_links = found_in(states, changed_links, IDENTIFIER_SITE_KEY)
    persons = scratch.save(
        changed_links.select("icn")
        .union(related_links.select("icn"))
        .dropna()
        .distinct()
    )
    links = scratch.save(get_current_links(persons, ["icn"]))
    return persons, build_identity_table(
        links, sites, rivals=get_current_links(links, IDENTIFIER_SITE_KEY)
    )


def drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Diff the stored table against a rebuild, returning 'changed', 'obsolete' or 'missing' rows."""
    stored_names = {name: f"stored_{name}" for name in IDENTIFIER_COLUMNS}
    stored = stored.dropna(subset="icn").withColumnsRenamed(stored_names)
    rebuilt = enable_shuffle_reuse(rebuilt).dropna(subset="icn")

    joined = lookup(stored, rebuilt.withColumn("drift", lit("changed")), ["icn"])
    has_changed = array(*stored_names.values()) != array(*IDENTIFIER_COLUMNS)
    stale = (
        joined.filter(isnull("drift") | has_changed)
        .fillna("obsolete", "drift")
        .distinct()
    )
    missing = missing_from(rebuilt, stored, ["icn"])
    return (
        stale.unionByName(missing, allowMissingColumns=True)
        .fillna("missing", "drift")
        .select("icn", "drift", *stored_names.values(), *IDENTIFIER_COLUMNS)
    )


def build_identity_history(
    log: DataFrame, sites: SiteMapping, days: Sequence[date]
) -> DataFrame:
    """Build identity snapshots as of the start of each of ``days``, keeping only changed rows.

    Each day is a column, not a copy of the log, so the log is read and shuffled once.
    """
    days = sorted(days)
    current_cols = [f"held_{i}" for i in range(len(days))]
    shared_cols = [f"shared_{i}" for i in range(len(days))]

    as_of_filters = [col("ingested_at") < timestamp_literal(day) for day in days]
    state_aggs = (
        latest_version_matches(is_active_link(), as_of).alias(name)
        for name, as_of in zip(current_cols, as_of_filters)
    )
    links = enable_shuffle_reuse(log.groupBy(*LINK_KEY).agg(*state_aggs))
    shared_flags = links.groupBy(*IDENTIFIER_SITE_KEY).agg(
        *(
            (count_if(current_col) > 1).alias(name)
            for name, current_col in zip(shared_cols, current_cols)
        )
    )
    ever_shared = shared_flags.filter(array_contains(array(*shared_cols), True))
    joined = lookup(links, ever_shared, IDENTIFIER_SITE_KEY)

    def build_snapshot(day_index: int) -> Column:
        is_current = col(current_cols[day_index])
        is_unique = is_current & ~is_true(col(shared_cols[day_index]))
        return struct(*_build_identifier_aggregates(sites, is_current, is_unique))

    null_snapshot = struct(
        *(lit(None).cast(TEXT).alias(name) for name in IDENTIFIER_COLUMNS)
    )
    snapshots = joined.groupBy("icn").agg(
        array(null_snapshot, *map(build_snapshot, range(len(days)))).alias("rows")
    )
    before = col("rows")[col("place")]
    after = col("rows")[col("place") + 1]
    return (
        snapshots.select("*", posexplode(lit(days)).alias("place", "as_of"))
        .filter(before != after)
        .select(
            "icn", "as_of", *(after[name].alias(name) for name in IDENTIFIER_COLUMNS)
        )
    )
