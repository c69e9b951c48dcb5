"""Queries that compute approximate monitoring metrics for the association log."""

from pyspark.sql import DataFrame, SparkSession

from musterroll.jobs import summaries
from musterroll.plans import estimates
from musterroll.plans.links import LINK_KEY
from musterroll.queries.replay import open_archive, create_workspace


def approx_persons_per_site(spark: SparkSession, location: str) -> DataFrame:
    """Estimate monthly and cumulative distinct persons per site from stored sketches.

    Exact distinct counts are not additive across months, whereas sketches can be merged.
    """
    return summaries.sketch_persons(
        create_workspace(spark, location, ["site_associations"])
    )


def approx_ingestion_lag(spark: SparkSession, location: str) -> DataFrame:
    """Estimate ingestion lag percentiles for each site.

    They indicate how long a stream should wait for late-arriving rows.
    """
    return estimates.estimate_ingestion_lag(
        open_archive(spark, location)["site_associations"]
    )


def approx_hot_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find the hot keys among the log's persons, sites and identifiers.

    They are usually placeholder values, and they slow down joins that do not handle skew.
    """
    return estimates.find_hot_keys(
        open_archive(spark, location)["site_associations"], LINK_KEY
    )


def approx_identifier_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the share of each site's persons who also appear at each identity site.

    This shows the sites for which a lookup in the identity table is likely to succeed.
    """
    archive = open_archive(spark, location)
    associations_df = archive["site_associations"]
    return estimates.estimate_identifier_coverage(
        associations_df, archive.rules.identity_sites
    )
