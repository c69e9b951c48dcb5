"""Resolve EDIPI ownership from the defence site's reports.

This lookup feeds the caregiver table. It reads the ``edipi`` column and uses the latest ingestion
time, whereas the identity table reads the site identifier and uses the latest modification time,
so the two can disagree.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, struct, when

from musterroll.config import Rules
from musterroll.functions.records import is_active
from musterroll.operators.joins import lookup, missing_from
from musterroll.operators.latest import deduplicate_with_count, latest
from musterroll.operators.reuse import enable_shuffle_reuse
from musterroll.operators.timeline import rank_by_recency


def is_edipi_report(rules: Rules) -> Column:
    """Check if an association row is active and from the defence site, regardless of operation."""
    return (col("site_sid") == rules.edipi_site) & is_active()


def reports(association_log: DataFrame, rules: Rules) -> DataFrame:
    """Return ``edipi``, ``icn`` and ``ingested_at`` for every EDIPI report, including nulls."""
    return association_log.filter(is_edipi_report(rules)).select(
        "edipi", "icn", "ingested_at"
    )


def _get_latest_per_pair(edipi_reports: DataFrame) -> DataFrame:
    return enable_shuffle_reuse(
        edipi_reports.groupBy("edipi", "icn").agg(
            F.max("ingested_at").alias("ingested_at")
        )
    )


def rank_owners(association_log: DataFrame, rules: Rules) -> DataFrame:
    """Rank the persons reported for each EDIPI by latest ingestion time; owners have rank 1."""
    pairs = _get_latest_per_pair(reports(association_log, rules)).withColumnRenamed(
        "ingested_at", "last_ingested_at"
    )
    return rank_by_recency(pairs, ["edipi"], "last_ingested_at", "owner_rank")


def newest_reports(edipi_reports: DataFrame) -> DataFrame:
    """Return the distinct `reports` rows with the latest ingestion time for each EDIPI."""
    return latest(_get_latest_per_pair(edipi_reports), ["edipi"], "ingested_at")


def get_owners(association_log: DataFrame, rules: Rules) -> DataFrame:
    """Map each ``edipi``, including null, to every ``icn`` reported in its latest load."""
    return newest_reports(reports(association_log, rules)).select("edipi", "icn")


def find_source_mismatches(owners: DataFrame, identities: DataFrame) -> DataFrame:
    """Find ICN-EDIPI pairs that exist in either the lookup or the identity table, but not both.

    Each pair includes the count and the minimum of the person's EDIPIs in the other source.
    """

    def tag_pairs(df: DataFrame, from_lookup: bool) -> DataFrame:
        return df.select("icn", "edipi", lit(from_lookup).alias("from_lookup")).dropna()

    pairs = enable_shuffle_reuse(
        tag_pairs(owners, True)
        .unionByName(tag_pairs(identities, False))
        .groupBy("icn", "edipi")
        .agg(
            bool_or("from_lookup").alias("in_lookup"),
            bool_or(~col("from_lookup")).alias("in_identity"),
        )
    )

    def summarize_source(flag_column: str) -> Column:
        min_edipi = F.min(when(col(flag_column), col("edipi")))
        return struct(
            count_if(flag_column).alias("other_count"), min_edipi.alias("other_edipi")
        )

    person_summaries = pairs.groupBy("icn").agg(
        summarize_source("in_lookup").alias("lookup"),
        summarize_source("in_identity").alias("identity"),
    )
    in_lookup = col("in_lookup")
    mismatches = pairs.filter(in_lookup != col("in_identity"))
    return (
        lookup(mismatches, person_summaries, ["icn"])
        .withColumns(
            {
                "found_in": when(in_lookup, "lookup").otherwise("identity"),
                "other": when(in_lookup, col("identity")).otherwise(col("lookup")),
            }
        )
        .select("icn", "edipi", "found_in", "other.*")
    )


def find_stale_pairs(table: DataFrame, source: DataFrame) -> DataFrame:
    """Find stored ICN-EDIPI pairs that no longer exist in the table's EDIPI ``source``.

    Merges upsert by EDIPI and never delete, so these rows persist indefinitely. Each pair includes
    the EDIPI's minimum current ICN and the ICN's minimum current EDIPI, if any.
    """
    key_columns = ["edipi", "icn"]
    stored_pairs = deduplicate_with_count(
        table.select(*key_columns).dropna(), "stored_rows"
    )
    current_owners = source.groupBy("edipi").agg(F.min("icn").alias("current_owner"))
    current_edipis = source.groupBy("icn").agg(F.min("edipi").alias("current_edipi"))
    stale_pairs = missing_from(stored_pairs, source, key_columns)
    return lookup(
        lookup(stale_pairs, current_owners, ["edipi"]), current_edipis, ["icn"]
    )
