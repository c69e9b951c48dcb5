"""Former prisoners of war (POW) flagged in the association log but not in the disability table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, when

from musterroll.functions.records import is_active_pow_link
from musterroll.operators.joins import found_in, join_on
from musterroll.operators.reuse import enable_shuffle_reuse
from musterroll.plans.links import LINK_KEY, count_delivered_rows


def flagged_links(log: DataFrame) -> DataFrame:
    """Return links whose latest version is POW-flagged, with ``modified_at`` and ``flagged_rows``.

    Flags are rare, so the latest version is computed only for links that were ever flagged.
    """
    flagged_versions = log.filter(is_active_pow_link()).groupBy(
        *LINK_KEY, "modified_at"
    )
    flagged = enable_shuffle_reuse(
        flagged_versions.agg(count_delivered_rows(log).alias("flagged_rows"))
    )
    versions = found_in(
        log.select(*LINK_KEY, "modified_at"), flagged, LINK_KEY, null_safe=True
    )
    latest = versions.groupBy(*LINK_KEY).agg(F.max("modified_at").alias("modified_at"))
    return join_on(
        flagged, latest, [*LINK_KEY, "modified_at"], "left_semi", null_safe=True
    )


def count_gaps(
    log: DataFrame, identities: DataFrame, disability: DataFrame
) -> DataFrame:
    """Return one row counting the flagged records and those missing from the disability table.

    A flagged row counts once per matching identity row, or once if there is no match.
    ``missing_rows_strict`` follows SQL ``NOT IN`` semantics: a single null ICN in the disability
    table makes it 0, so ``missing_rows`` is the metric to act on.
    """
    one = lit(1)
    persons = (
        flagged_links(log)
        .select("icn", "flagged_rows")
        .unionByName(
            identities.select("icn", one.alias("identity")), allowMissingColumns=True
        )
        .unionByName(
            disability.select("icn", one.alias("listed")), allowMissingColumns=True
        )
        .groupBy("icn")
        .agg(
            F.sum("flagged_rows").alias("flagged_rows"),
            count("identity").alias("identities"),
            (count("listed") > 0).alias("listed"),
        )
    )
    has_icn = col("icn").isNotNull()
    in_disability = col("listed")
    record_count = col("flagged_rows") * greatest(when(has_icn, col("identities")), one)

    def count_records(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, record_count)), lit(0))

    strict_count = (
        when(count_if(in_disability) == 0, count_records(lit(True)))
        .when(count_if(in_disability & ~has_icn) > 0, 0)
        .otherwise(count_records(has_icn & ~in_disability))
    )
    return persons.agg(
        count_records(lit(True)).alias("flagged_rows"),
        count_records(~(has_icn & in_disability)).alias("missing_rows"),
        count_if(has_icn & ~in_disability & record_count.isNotNull()).alias(
            "missing_persons"
        ),
        strict_count.alias("missing_rows_strict"),
    )


def find_missing_persons(
    log: DataFrame, identities: DataFrame, disability: DataFrame
) -> DataFrame:
    """Find flagged persons missing from the disability table, with identifiers and a reason."""
    flagged = (
        flagged_links(log.dropna(subset="icn"))
        .groupBy("icn")
        .agg(
            count("*").alias("flagged_links"),
            F.max("modified_at").alias("last_modified"),
        )
    )
    reason = when(count("participant_id") == 0, "no_participant_id").otherwise(
        "not_loaded"
    )
    identifiers = identities.groupBy("icn").agg(
        F.min("participant_id").alias("participant_id"),
        F.min("edipi").alias("edipi"),
        reason.alias("reason"),
    )
    missing = flagged.join(disability.select("icn").distinct(), "icn", "left_anti")
    return missing.join(identifiers, "icn", "left").fillna("no_identity", "reason")
