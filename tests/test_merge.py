"""Test the merge operators against a row-by-row reference implementation of SQL MERGE."""

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from musterroll.operators.conform import MissingColumnsError
from musterroll.operators.merge import (
    replace_keys,
    upsert,
    upsert_columns,
    upsert_if_newer,
    upsert_in_order,
)
from tests.support import to_multiset

keys = st.sampled_from(["a", "b", "c", None])
values = st.sampled_from([1, 2, 3, None])
rows = st.lists(st.tuples(keys, values), max_size=6)
few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)


def reference_merge(table, updates):
    def find_by_key(key, candidates):
        return [row for row in candidates if key is not None and row[0] == key]

    merged = [
        matches[0] if len(matches := find_by_key(row[0], updates)) == 1 else row
        for row in table
    ]
    merged += [row for row in updates if not find_by_key(row[0], table)]
    duplicate_key_updates = [
        row for row in updates if len(find_by_key(row[0], updates)) > 1
    ]
    return merged, [row for row in duplicate_key_updates if find_by_key(row[0], table)]


@few_examples
@given(table=rows, updates=rows)
@example(
    table=[("a", 1), ("a", 2), ("b", 1), (None, 1)],
    updates=[("a", None), ("b", 2), ("b", 2), ("c", 1), ("c", 2), (None, 1)],
)
def test_upsert_matches_sql_merge_semantics(frame, table, updates):
    result = upsert(
        frame("key string, v int", *table), frame("key string, v int", *updates), "key"
    )
    merged, conflicts = reference_merge(table, updates)
    assert (to_multiset(result.rows), to_multiset(result.conflicts)) == (
        to_multiset(merged),
        to_multiset(conflicts),
    )


@few_examples
@given(table=rows, batches=st.lists(rows, max_size=4))
@example(
    table=[("b", 1)],
    batches=[
        [("a", 1), ("a", 2), (None, 1)],
        [("a", 3), ("b", 2)],
        [("a", 1), ("a", 1), (None, 1)],
    ],
)
def test_upsert_in_order_matches_sequential_batch_upserts(frame, table, batches):
    updates = [
        (*row, batch_index)
        for batch_index, batch in enumerate(batches)
        for row in batch
    ]
    result = upsert_in_order(
        frame("key string, v int", *table),
        frame("key string, v int, n int", *updates),
        "key",
        "n",
    )
    all_conflicts = []
    for batch in batches:
        table, conflicts = reference_merge(table, batch)
        all_conflicts += conflicts
    assert (to_multiset(result.rows), to_multiset(result.conflicts)) == (
        to_multiset(table),
        to_multiset(all_conflicts),
    )


@few_examples
@given(
    table=st.lists(st.tuples(keys, values, values), max_size=5),
    cells=st.dictionaries(st.tuples(keys, st.sampled_from("xyz")), values),
)
@example(
    table=[("a", 1, 1), ("a", 2, 2), (None, 1, 1)],
    cells={
        ("a", "x"): None,
        ("b", "x"): 1,
        ("b", "y"): 2,
        (None, "x"): 3,
        (None, "y"): None,
    },
)
def test_upsert_columns_matches_per_column_merges(frame, table, cells):
    merged_df = upsert_columns(
        frame("key string, x int, y int", *table),
        frame(
            "key string, target string, v int",
            *((*cell, v) for cell, v in cells.items()),
        ),
        "key",
        "v",
        {name: col("target") == name for name in "xy"},
    )
    expected = [dict(zip(["key", "x", "y"], row)) for row in table]
    for (key, column), value in cells.items():
        if column in "xy":
            matches = [row for row in expected if key is not None and row["key"] == key]
            if not matches:
                expected.append({"key": key, "x": None, "y": None, column: value})
            for row in matches:
                row[column] = value
    assert to_multiset(merged_df) == to_multiset(row.values() for row in expected)


def test_upsert_resolves_columns_case_insensitively_and_casts_types(frame):
    target_df = frame("key string, rated_on string", ("a", None))
    updates_df = frame("extra int, RATED_ON int, Key string", (0, 20240101, "a"))
    merged_df = upsert(target_df, updates_df, "key").rows
    assert (merged_df.columns, to_multiset(merged_df)) == (
        target_df.columns,
        {("a", "20240101"): 1},
    )


def test_upsert_rejects_updates_with_missing_columns(frame):
    with pytest.raises(MissingColumnsError, match="rated_on"):
        upsert(frame("key string, rated_on string"), frame("key string"), "key")


def test_each_update_is_labelled_with_its_merge_outcome(frame):
    expected = [
        ("stored", 1, "superseded"),
        ("stored", 2, "overwrite"),
        ("stored", 3, "conflict"),
        ("stored", 3, "conflict"),
        ("new", 1, "insert"),
        ("new", 1, "insert"),
        ("new", 2, "overwrite"),
        (None, 3, "insert"),
    ]
    updates_df = frame("key string, batch int", *(row[:2] for row in expected))
    result = upsert_in_order(
        frame("key string, batch int", ("stored", 0)), updates_df, "key", "batch"
    )
    assert to_multiset(result.updates) == to_multiset(expected)


def test_only_a_strictly_newer_update_overwrites(frame):
    schema = "key string, time int, v string"
    target_rows = [
        ("a", 1, "old"),
        ("a", 2, "old"),
        ("a", None, "old"),
        ("b", None, "old"),
    ]
    updates_df = frame(schema, ("a", 2, "new"), ("b", None, "new"), ("c", None, "new"))
    assert to_multiset(
        upsert_if_newer(frame(schema, *target_rows), updates_df, "key", "time")
    ) == {
        ("a", 2, "new", "updated"): 2,
        ("a", 2, "old", "kept"): 1,
        ("b", None, "old", "kept"): 1,
        ("c", None, "new", "inserted"): 1,
    }


def test_affected_key_without_replacement_is_deleted(frame):
    target_df = frame(
        "key string, v int", ("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)
    )
    affected_keys_df = frame("key string", ("a",), ("b",), (None,))
    result_df = replace_keys(
        target_df, frame("key string, v int", ("a", 3)), ["key"], affected_keys_df
    )
    assert to_multiset(result_df) == to_multiset([("a", 3), ("c", 1)])
