"""Compare approximate queries with exact results on a log large enough to force approximation."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from math import ceil, floor
from random import Random

import pytest

from musterroll.jobs import summaries
from musterroll.plans.links import LINK_KEY
from musterroll.queries import estimates
from tests.deliveries import BENEFITS, DEFENCE, PROFILES, link
from tests.support import to_multiset
from tests.tangled import generate_random_tables, write_archive


@pytest.fixture(scope="module")
def log():
    """Generate a skewed log: one person has a third of the rows and site sizes vary widely."""
    rng = Random(0)
    rows = generate_random_tables(seed=2)["site_associations"]
    sites = [DEFENCE, BENEFITS, PROFILES, 1, 2, 3]
    weights = [400, 200, 100, 300, 10, 0.1]
    for site in rng.choices(sites, weights, k=150_000):
        icn = "placeholder" if rng.random() < 1 / 3 else str(rng.randrange(60_000))
        ingested_at = datetime(2024, 1, 1) + timedelta(hours=rng.randrange(2000))
        modified_at = ingested_at - timedelta(seconds=rng.lognormvariate(8, 2) - 100)
        identifier = str(int(rng.paretovariate(0.3)))
        rows.append(
            link(
                icn, site, identifier, modified_at=modified_at, ingested_at=ingested_at
            )
        )
    return rows


@pytest.fixture(scope="module")
def archive(log, tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("large"), {"site_associations": log})


def get_non_null_rows(rows, *columns):
    values = ([row[name] for name in columns] for row in rows)
    return [row for row in values if None not in row]


def test_person_counts_are_within_five_percent(spark, log, archive):
    icns_by_site_month = defaultdict(list)
    for site, icn, ingested_at in get_non_null_rows(
        log, "site_sid", "icn", "ingested_at"
    ):
        icns_by_site_month[site, ingested_at.date().replace(day=1)].append(icn)

    rows = estimates.approx_persons_per_site(spark, archive).collect()

    assert sorted(row[:2] for row in rows) == sorted(icns_by_site_month)
    for site, month, row_count, monthly_estimate, cumulative_estimate in rows:
        monthly_icns = [
            icns
            for (s, m), icns in icns_by_site_month.items()
            if s == site and m <= month
        ]
        cumulative_icns = set().union(*monthly_icns)
        assert row_count == len(icns_by_site_month[site, month])
        assert monthly_estimate == pytest.approx(
            len(set(icns_by_site_month[site, month])), rel=0.05, abs=2
        )
        assert cumulative_estimate == pytest.approx(
            len(cumulative_icns), rel=0.05, abs=2
        )


def test_sketches_survive_source_deletion_and_merge_late_data_by_month(deliver):
    def refresh_estimates():
        return to_multiset(summaries.sketch_persons(deliver.workspace).drop("site_sid"))

    january = datetime(2024, 1, 5)
    february = datetime(2024, 2, 5)
    deliver.associations(1, link("ann", 1, "x"), link("bob", 1, "y"))
    deliver.associations(2, link("ann", 1, "x", ingested_at=january))
    summaries.sketch_persons(deliver.workspace)
    deliver.associations(1)
    deliver.associations(
        3,
        *(
            link("cy", 1, "z", ingested_at=timestamp)
            for timestamp in (january, february)
        ),
    )
    assert refresh_estimates() == to_multiset(
        [
            (date(2023, 12, 1), 2, 2, 2),
            (date(2024, 1, 1), 2, 2, 3),
            (date(2024, 2, 1), 1, 1, 3),
        ]
    )

    deliver.associations(4, link("dee", 1, "w"))
    assert refresh_estimates() == to_multiset(
        [
            (date(2023, 12, 1), 3, 3, 3),
            (date(2024, 1, 1), 2, 2, 4),
            (date(2024, 2, 1), 1, 1, 4),
        ]
    )


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, log, archive):
    lags_by_site = defaultdict(list)
    for row in log:
        if row["modified_at"] and row["ingested_at"]:
            lags_by_site[row["site_sid"]].append(
                (row["ingested_at"] - row["modified_at"]).total_seconds()
            )

    rows = estimates.approx_ingestion_lag(spark, archive).collect()

    assert {row.site_sid: row.row_count for row in rows} == {
        s: len(v) for s, v in lags_by_site.items()
    }
    for site, count, *percentiles, max_lag in rows:
        sorted_lags = sorted(lags_by_site[site])
        assert max_lag == pytest.approx(sorted_lags[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            lower_bound = sorted_lags[max(floor((quantile - 0.005) * count) - 1, 0)]
            upper_bound = sorted_lags[min(ceil((quantile + 0.005) * count), count - 1)]
            assert lower_bound - 0.001 <= estimate <= upper_bound + 0.001


def test_hot_keys_include_all_heavy_hitters_and_exclude_rare_values(
    spark, log, archive
):
    counts = Counter(
        (column, str(value))
        for column in LINK_KEY
        for [value] in get_non_null_rows(log, column)
    )

    rows = estimates.approx_hot_keys(spark, archive).collect()

    assert {row[:2] for row in rows} >= {
        key for key, n in counts.items() if n >= 0.002 * len(log)
    }
    for column, value, estimate, total in rows:
        assert total == len(log)
        assert counts[column, value] >= 0.001 * total
        assert estimate == pytest.approx(counts[column, value], abs=0.001 * total)


def test_coverage_is_exact_for_small_and_large_sites(spark, log, archive):
    icns_by_site = defaultdict(set)
    for site, icn in get_non_null_rows(log, "site_sid", "icn"):
        icns_by_site[site].add(icn)
    exact_coverage = {
        (site, system): len(icns_by_site[site] & icns_by_site[system])
        / len(icns_by_site[site])
        for site in icns_by_site
        for system in (DEFENCE, BENEFITS, PROFILES)
    }

    rows = estimates.approx_identifier_coverage(spark, archive).collect()

    coverage = {row[:2]: row.covered_share for row in rows}
    assert coverage == pytest.approx(exact_coverage)
    assert coverage[DEFENCE, DEFENCE] == 1


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_persons_per_site,
        estimates.approx_ingestion_lag,
        estimates.approx_hot_keys,
        estimates.approx_identifier_coverage,
    ],
)
def test_empty_log_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []
