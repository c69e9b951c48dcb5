"""Compare timeline operators with plain Python reference results across time bucket widths."""

from datetime import datetime, timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from musterroll.operators.timeline import (
    compute_running_aggregate,
    as_of,
    rank_by_recency,
    compute_state_runs,
)
from tests.support import to_multiset

KEYS = ["a", "b", None]
BUCKET_WIDTHS = [timedelta(minutes=1), timedelta(hours=5), timedelta(days=1000)]


def hour(number):
    return datetime(1969, 12, 30) + timedelta(hours=number)


def time_sort_key(time):
    return time or datetime.min


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_state_runs_merge_across_buckets(frame, width):
    rng, points, expected = Random(0), [], []
    for key, states in zip(KEYS, ["xyz", "xxxxxxy", "x"]):
        timeline = [
            (hour(n), rng.choice(states)) for n in sorted(rng.sample(range(99), 70))
        ]
        points += [(key, *point) for point in timeline]
        runs = [list(run) for _, run in groupby(timeline, lambda point: point[1])]
        for run, next_run in zip(runs, [*runs[1:], [(None, None)]]):
            expected.append((key, run[0][1], run[0][0], *next_run[0], len(run)))

    df = frame("key string, time timestamp_ntz, state string", *points)
    assert to_multiset(
        compute_state_runs(df, ["key"], "time", "state", width)
    ) == to_multiset(expected)


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_running_sums_accumulate_across_buckets(frame, width):
    rng = Random(0)
    points = [
        (key, time, rng.randrange(9))
        for key in KEYS
        for time in [None, *map(hour, rng.sample(range(99), 30))]
    ]
    df = frame("key string, time timestamp_ntz, value long", *points)
    assert to_multiset(
        compute_running_aggregate(df, ["key"], "time", "value", F.sum, width=width)
    ) == to_multiset(
        (
            key,
            time,
            sum(
                v
                for k, t, v in points
                if k == key and time_sort_key(t) <= time_sort_key(time)
            ),
        )
        for key, time, _ in points
    )


def test_tied_rows_share_a_rank_and_leave_a_gap(frame):
    rng = Random(0)
    times = [None, *map(hour, range(0, 40, 4))]
    points = [(rng.choice(KEYS), rng.choice(times)) for _ in range(80)]
    ranked_df = rank_by_recency(
        frame("key string, time timestamp_ntz", *points), ["key"], "time", "n"
    )
    assert to_multiset(ranked_df) == to_multiset(
        (
            key,
            time,
            1
            + sum(
                k == key and time_sort_key(t) > time_sort_key(time) for k, t in points
            ),
        )
        for key, time in points
    )


def test_as_of_returns_latest_fact_at_or_before_each_lookup_time(frame):
    rng = Random(0)
    lookups = [(rng.choice("abc"), hour(rng.randrange(60))) for _ in range(80)]
    facts = [(rng.choice("ab"), hour(rng.randrange(10, 60, 7)), n) for n in range(20)]
    result_df = as_of(
        frame("key string, asked timestamp_ntz", *lookups),
        frame("key string, known timestamp_ntz, value int", *facts),
        ["key"],
        "asked",
        "known",
    )

    def get_latest_fact(key, lookup_time):
        return max(
            ((t, v) for k, t, v in facts if k == key and t <= lookup_time),
            default=(None, None),
        )

    assert to_multiset(result_df) == to_multiset(
        (*lookup, *get_latest_fact(*lookup)) for lookup in set(lookups)
    )
