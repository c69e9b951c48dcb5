from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, count

from musterroll.operators.ambiguity import drop_ambiguous, find_duplicates
from musterroll.operators.joins import (
    fan_out,
    found_in,
    join_on,
    join_within_tolerance,
    flag_key_exists,
    missing_from,
    not_in,
)
from musterroll.operators.latest import (
    get_max_row_per_key,
    latest,
    get_latest_ties,
    get_latest_without_ties,
    get_new_rows,
)
from tests.support import to_multiset


def test_null_keys_match_only_in_null_safe_mode(frame):
    left_df = frame(
        "a string, b string", ("x", None), (None, "x"), ("x", "y"), ("x", "y")
    )
    right_df = frame("a string, b string", ("x", None), ("x", "y"), ("x", "y"))
    keys = ["a", "b"]

    assert to_multiset(found_in(left_df, right_df, keys)) == {("x", "y"): 2}
    assert to_multiset(found_in(left_df, right_df, keys, null_safe=True)) == {
        ("x", "y"): 2,
        ("x", None): 1,
    }
    assert to_multiset(missing_from(left_df, right_df, keys)) == to_multiset(
        [("x", None), (None, "x")]
    )
    assert to_multiset(
        flag_key_exists(left_df, right_df, keys, "found").select("found")
    ) == {(True,): 2, (False,): 2}


def test_join_rejects_mismatched_key_types(frame):
    with pytest.raises(TypeError, match="int on the left, string on the right"):
        join_on(frame("id int", (7,)), frame("id string", ("7",)), ["id"])


def test_fan_out_matches_left_join(frame):
    left_df = frame("key int, a int", (1, 1), (1, 1), (2, 2), (None, 3))
    right_df = frame("key int, b int", (1, 5), (1, 5), (1, 6), (3, 7), (None, 8))
    assert to_multiset(fan_out(left_df, right_df, ["key"])) == to_multiset(
        left_df.join(right_df, "key", "left")
    )


@pytest.mark.parametrize("listed", [[], [1], [1, 1, 3], [None], [1, None]])
def test_not_in_matches_sql_semantics(spark, frame, listed):
    left_df = frame("key int", (1,), (2,), (2,), (None,))
    right_df = frame("key int", *((value,) for value in listed))
    query = "SELECT * FROM {rows} WHERE key NOT IN (SELECT key FROM {other})"
    expected_df = spark.sql(query, rows=left_df, other=right_df)
    assert to_multiset(not_in(left_df, right_df, "key")) == to_multiset(expected_df)


def test_range_join_finds_all_pairs_within_inclusive_tolerance(frame):
    rng, tolerance = Random(0), timedelta(hours=5)

    def generate_events():
        timestamps = (
            datetime(1969, 12, 31) + timedelta(hours=rng.randrange(50))
            for _ in range(60)
        )
        jittered = (ts + timedelta(microseconds=rng.randrange(2)) for ts in timestamps)
        return [(rng.choice("ab"), ts) for ts in jittered]

    left_rows = generate_events()
    right_rows = generate_events()
    joined_df = join_within_tolerance(
        frame("key string, one timestamp_ntz", *left_rows),
        frame("key string, other timestamp_ntz", *right_rows),
        ["key"],
        col("one"),
        col("other"),
        tolerance,
    )
    assert to_multiset(joined_df) == to_multiset(
        (left_key, left_ts, right_ts)
        for left_key, left_ts in left_rows
        for right_key, right_ts in right_rows
        if left_key == right_key and abs(left_ts - right_ts) <= tolerance
    )


@pytest.fixture(scope="module")
def versions(frame):
    return frame(
        "key string, time int, value string",
        ("plain", 1, "old"),
        ("plain", 1, "old"),
        ("plain", None, "undated"),
        ("plain", 2, "new"),
        ("copies", 2, "same"),
        ("copies", 2, "same"),
        ("copies", 1, "old"),
        ("undated", None, "a"),
        ("undated", None, None),
        (None, 1, "old"),
        (None, 2, "new"),
    ).repartition(3)


UNTIED_ROWS = [("plain", 2, "new"), (None, 2, "new")]
TIED_ROWS = [("copies", 2, "same")] * 2 + [
    ("undated", None, "a"),
    ("undated", None, None),
]


def test_latest_keeps_ties_and_duplicates(versions):
    assert to_multiset(latest(versions, ["key"], "time")) == to_multiset(
        UNTIED_ROWS + TIED_ROWS
    )


def test_tied_key_is_rejected_without_fallback_to_older_rows(versions):
    assert to_multiset(
        get_latest_without_ties(versions, ["key"], "time")
    ) == to_multiset(UNTIED_ROWS)
    assert to_multiset(get_latest_ties(versions, ["key"], "time")) == to_multiset(
        TIED_ROWS
    )


def test_max_row_per_key_breaks_ties_by_next_column_with_nulls_lowest(versions):
    result_df = get_max_row_per_key(
        versions, ["key"], ["time", "value"], count("*").alias("rows")
    )
    assert result_df.columns == ["key", "time", "value", "rows"]
    assert to_multiset(result_df) == to_multiset(
        [
            ("plain", 2, "new", 4),
            ("copies", 2, "same", 3),
            ("undated", None, "a", 2),
            (None, 2, "new", 2),
        ]
    )


def test_get_new_rows_deduplicates_and_treats_nulls_as_equal(frame):
    incoming_df = frame(
        "a int, b int", (1, None), (1, None), (None, 1), (None, 1), (2, 2)
    )
    existing_df = frame("a int, b int", (1, None), (3, 3))
    assert to_multiset(get_new_rows(incoming_df, existing_df)) == to_multiset(
        [(None, 1), (2, 2)]
    )


def test_drop_ambiguous_checks_keys_independently_and_ignores_nulls(frame):
    ambiguous = [("ann", "1"), ("ann", "2"), ("bob", "2"), (None, "3"), ("cy", "3")]
    unambiguous = [("dee", "4"), (None, "5"), (None, "6"), ("eve", None), ("fay", None)]
    links_df = frame("person string, identifier string", *ambiguous, *unambiguous)

    assert to_multiset(
        drop_ambiguous(links_df, ["person"], ["identifier"])
    ) == to_multiset(unambiguous)
    assert to_multiset(find_duplicates(links_df, ["person"], "links")) == to_multiset(
        [("ann", 2), (None, 3)]
    )
