from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    nullif,
    repeat,
    spark_partition_id,
    when,
)

from musterroll.llm.forest import DisjointSet
from musterroll.llm.steps import join_lookup, save_result, with_offset
from musterroll.llm.tasks import spans
from musterroll.llm.union_find import find_roots
from musterroll.sources.scratch import ScratchFolder
from tests.llm.corpus import find_connected_components
from tests.support import to_multiset, get_non_adaptive_plan, settings


def test_large_lookup_is_not_broadcast_despite_small_compressed_size(spark):
    lookup = save_result(
        spark.range(100).withColumn("text", repeat(lit("a"), 50_000)), "test"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert lookup.size > 5_000_000
        assert "Broadcast" not in get_non_adaptive_plan(
            join_lookup(spark.range(10), lookup, ["id"])
        )


def test_skewed_null_join_key_is_matched_and_spread_across_partitions(spark, frame):
    df = spark.range(9000).withColumn("key", when(col("id") % 3 > 0, col("id")))
    lookup = save_result(
        frame("key long, value string", (None, "hot"), (1, "one")), "test"
    )
    static_plan_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, static_plan_conf):
        joined = join_lookup(df, lookup, ["key"], spread=["id"])
        assert to_multiset(joined.select("value")) == {
            ("hot",): 3000,
            ("one",): 1,
            (None,): 5999,
        }
        assert max(to_multiset(joined.select(spark_partition_id())).values()) < 1500


def test_offsets_accumulate_across_buckets_per_key(spark):
    df = spark.range(200).withColumn("key", nullif(col("id") % 2, lit(0)))
    bucket = floor(col("id") / 7)
    result = with_offset(
        df, "offset", col("id"), keys=["key"], bucket=bucket, order=["id"]
    )
    expected = ((row_id, sum(range(row_id % 2, row_id, 2))) for row_id in range(200))
    assert to_multiset(result.select("id", "offset")) == to_multiset(expected)


@pytest.mark.usefixtures("either_join")
def test_union_find_resolves_long_chains_incrementally(spark, frame):
    nodes = Random(0).sample(range(60), 60)
    edges = [*zip(nodes[:40], nodes[1:40]), *zip(nodes[40:], nodes[41:]), (7, 7)]
    with ScratchFolder(spark, "test") as scratch:
        initial_roots = find_roots(frame("a long, b long", *edges[::2]), scratch)
        roots = find_roots(
            frame("a long, b long", *edges[1::2]), scratch, initial_roots
        )
        chains = nodes[:40], nodes[40:]
        assert to_multiset(roots.rows) == to_multiset(
            (n, min(c)) for c in chains for n in c if n != min(c)
        )


def test_disjoint_set_matches_reference_connected_components():
    left, right = np.random.default_rng(0).integers(80, size=(2, 60))
    disjoint_set = DisjointSet(80)
    edges = {frozenset(pair) for pair in zip(left, right)}
    disjoint_set.unite(left[:30], right[:30])
    disjoint_set.unite(left[30:], right[30:])
    assert disjoint_set.roots.tolist() == find_connected_components(
        range(80), lambda a, b: {a, b} in edges
    )


def test_spans_stay_within_limit_unless_single_item_exceeds_it():
    assert list(spans(np.array([3, 2, 9, 0, 0, 5]), 5)) == [(0, 2), (2, 3), (3, 6)]
