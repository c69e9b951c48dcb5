"""Record linkage queries for records that cannot be matched on exact keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, right

from musterroll.jobs.workspace import IDENTITY
from musterroll.models import link_resolver, match_weights, rating_matcher
from musterroll.plans.disability_files import split_rating_fields
from musterroll.plans.disability_reports import duplicate_participants
from musterroll.queries import shared_sql as sql
from musterroll.queries.replay import open_archive
from musterroll.sources.scratch import ScratchFolder

# The identity table column for each configured identity site.
_SITE_COLUMNS = ("edipi", "participant_id", "profile_id")


def duplicate_participant_candidates(spark: SparkSession, location: str) -> DataFrame:
    """Find participant pairs with the same birth date and postal code and a fuzzy name match.

    Each pair is probably one individual, who would be duplicated in the disability table.
    """
    return duplicate_participants(open_archive(spark, location)["disability_monthly"])


# DuckDB computes edit distance on bytes, so first map each pair's characters to single bytes.
DUPLICATE_PARTICIPANTS_SQL = f"""
    WITH records AS (
        SELECT DISTINCT {sql.integer("ptcpnt_id")} AS participant, date_of_birth,
            addrs_zip_prefix_nbr, vet_ssn_nbr, upper(trim(last_nm, ' ')) AS last_nm,
            upper(trim(first_nm, ' ')) AS first_nm
        FROM disability_monthly),
    pairs AS (
        SELECT a, b,
            array_to_string(list_distinct(regexp_extract_all(
                a.last_nm || a.first_nm || b.last_nm || b.first_nm, '(?s).')), '') AS wide,
            array_to_string(list_transform(range(1, 128), lambda code: chr(code::INTEGER)), '')
                AS narrow
        FROM records a JOIN records b USING (date_of_birth, addrs_zip_prefix_nbr)
        WHERE a.participant < b.participant),
    measured AS (
        SELECT a, b,
            levenshtein(translate(a.last_nm, wide, narrow), translate(b.last_nm, wide, narrow))
            + levenshtein(translate(a.first_nm, wide, narrow), translate(b.first_nm, wide, narrow))
                AS distance
        FROM pairs)
    SELECT a.participant AS participant_a, b.participant AS participant_b,
        min(distance)::INTEGER AS name_distance,
        count(*) FILTER (a.vet_ssn_nbr = b.vet_ssn_nbr) > 0 AS same_ssn
    FROM measured WHERE distance <= 2 GROUP BY ALL"""


def rating_record_matching(spark: SparkSession, location: str) -> DataFrame:
    """Match rating lines to participants by identifiers and names, holding out every fifth label.

    This recovers lines whose participant ID is missing or malformed.
    """
    archive = open_archive(spark, location)
    return rating_matcher.match_lines(
        split_rating_fields(archive["rating_lines"]),
        archive["disability_monthly"],
        held_out=col("line_no") % 5 == 0,
        model_path=ScratchFolder(spark, "rating-matcher").path,
    )


def ambiguous_link_resolution(spark: SparkSession, location: str) -> DataFrame:
    """Select each person's most likely candidate identifier, holding out ICNs ending in 0 or 5.

    This suggests a resolution for the ambiguous links excluded from the identity table.
    """
    archive = open_archive(spark, location)
    return link_resolver.resolve_links(
        archive["site_associations"],
        archive[IDENTITY],
        dict(zip(_SITE_COLUMNS, archive.rules.identity_sites)),
        held_out=right("icn", lit(1)).isin("0", "5"),
        model_path=ScratchFolder(spark, "link-resolver").path,
    )


def match_weights_unlabelled(spark: SparkSession, location: str) -> DataFrame:
    """Estimate how strongly agreement on each field indicates that two participants match.

    The weights are learned without labels, and can be used to score suspected duplicates.
    """
    monthly_df = open_archive(spark, location)["disability_monthly"]
    return match_weights.participant_match_weights(monthly_df)
