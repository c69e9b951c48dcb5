"""Check Spark's physical plans when no input is small enough to broadcast."""

import re

import pytest
from pyspark.sql.functions import col, sha2, when

from musterroll.operators.joins import fan_out, missing_from, not_in
from musterroll.operators.latest import latest
from musterroll.operators.merge import upsert
from musterroll.operators.similarity import find_similar_pairs
from musterroll.plans import identity
from musterroll.plans import links as link_plans
from musterroll.queries import (
    caregiver_reports,
    caregivers,
    checks,
    deliveries,
    estimates,
    links,
)
from musterroll.queries.replay import create_workspace
from tests.support import get_final_adaptive_plan, get_non_adaptive_plan, settings


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def find_association_log_scans(plan):
    return re.findall(r"FileScan parquet .*site_associations.*", plan)


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (links.current_links, 1),
        (links.unambiguous_links, 1),
        (links.person_crosswalk, 1),
        (links.site_quality_report, 1),
        (links.edipi_owner_ranking, 1),
        (links.edipi_source_disagreement, 1),
        (caregivers.caregiver_updates, 1),
        (caregiver_reports.caregiver_feed_reconciliation, 1),
        (caregiver_reports.caregiver_merge_conflicts, 1),
        (caregiver_reports.caregiver_edipi_as_of, 1),
        (caregiver_reports.caregivers_without_edipi, 2),
        (checks.stale_edipis, 1),
        (checks.pow_gap_check_job, 2),
        (deliveries.late_rows_by_file, 2),
        (estimates.approx_hot_keys, 1),
        (estimates.approx_identifier_coverage, 1),
    ],
)
def test_query_has_expected_log_scan_count_and_no_broadcast(
    spark, sample, query, scans
):
    plan = get_non_adaptive_plan(query(spark, sample))
    assert len(find_association_log_scans(plan)) == scans
    assert not re.search("Broadcast|CartesianProduct|Python", plan)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (links.current_links, 3),
        (links.unambiguous_links, 5),
        (estimates.approx_identifier_coverage, 2),
    ],
)
def test_query_has_expected_shuffle_count(spark, sample, query, shuffles):
    plan = get_non_adaptive_plan(query(spark, sample))
    assert len(re.findall(r"- Exchange ", plan)) == shuffles


def test_ambiguous_links_are_dropped_without_a_join(spark, sample):
    log_df = (
        create_workspace(spark, sample, ["site_associations"]).associations().read()
    )
    assert "Join" not in get_non_adaptive_plan(
        link_plans.filter_unambiguous(link_plans.current_links(log_df))
    )


def test_identity_rebuild_scans_log_once_with_pushdown_and_column_pruning(
    spark, sample
):
    workspace = create_workspace(spark, sample, ["site_associations", "institutions"])
    sites = identity.resolve_identifier_sites(workspace.institutions(), workspace.rules)
    log_df = link_plans.filter_identity_sites(
        workspace.associations().read(), workspace.rules
    )

    plan = get_non_adaptive_plan(
        identity.build_identity_table(link_plans.current_links(log_df), sites)
    )

    [scan] = find_association_log_scans(plan)
    assert "PushedFilters: [In(site_sid" in scan and "pow_flag" not in scan
    assert not re.search("Join|Window", plan)


def test_validity_intervals_scan_log_once(spark, sample):
    log_df = (
        create_workspace(spark, sample, ["site_associations"]).associations().read()
    )
    assert (
        len(
            find_association_log_scans(
                get_non_adaptive_plan(link_plans.build_validity_intervals(log_df))
            )
        )
        == 1
    )


def test_signature_join_uses_sort_merge_even_for_small_inputs(spark, frame):
    names_df = frame("id int, block int, name string", (1, 1, "ANNA"), (2, 1, "ANNE"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        plan = get_non_adaptive_plan(
            find_similar_pairs(names_df, "id", ["block"], ["name"])
        )
    assert set(re.findall(r"(\w+Join) \[[^]]*signature", plan)) == {"SortMergeJoin"}


SKEWED_JOINS = {
    "latest": lambda skewed_df, uniform_df: latest(
        skewed_df.withColumn("time", col("key") % 7), ["key"], "time"
    ),
    "missing_from": lambda skewed_df, uniform_df: missing_from(
        skewed_df, uniform_df, ["key"]
    ),
    "not_in": lambda skewed_df, uniform_df: not_in(skewed_df, uniform_df, "key"),
    "fan_out": lambda skewed_df, uniform_df: fan_out(
        uniform_df.select("key"), skewed_df, ["key"]
    ),
    "hot_table": lambda skewed_df, uniform_df: upsert(
        skewed_df, uniform_df, "key"
    ).rows,
    "hot_updates": lambda skewed_df, uniform_df: upsert(
        uniform_df, skewed_df, "key"
    ).updates,
}


@pytest.mark.parametrize("operator", SKEWED_JOINS)
def test_aqe_splits_skewed_join_partition(spark, operator):
    uniform_df = spark.range(30_000, numPartitions=8).select(
        col("id").alias("key"), sha2(col("id").cast("string"), 256).alias("value")
    )
    skewed_df = uniform_df.withColumn(
        "key", when(col("key") % 3 == 0, 1).otherwise(col("key"))
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_conf):
        assert "skew=true" in get_final_adaptive_plan(
            SKEWED_JOINS[operator](skewed_df, uniform_df)
        )
