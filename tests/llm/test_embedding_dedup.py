from math import inf, nan

import numpy as np
import pytest

from musterroll.llm import queries
from musterroll.llm.embedding_dedup import embedding_duplicates, quantise
from tests.llm.corpus import (
    find_connected_components,
    run_corpus_sql,
    with_clashing_columns,
)
from tests.support import to_multiset

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def test_query_matches_reference_sql(spark, sample):
    groups = queries.embedding_near_duplicates(spark, sample)
    assert [dtype for _, dtype in groups.dtypes] == [*["bigint"] * 3, "boolean"]
    assert to_multiset(groups) == to_multiset(
        run_corpus_sql(sample, queries.EMBEDDING_COMPONENTS_SQL)
    )


def test_quantisation_error_bound_holds_for_normal_and_heavy_tailed_vectors():
    rng = np.random.default_rng(0)
    for _ in range(500):
        x, y = rng.normal(size=(2, 6)) ** rng.choice([1, 3, 7])
        (codes_x, scale_x, error_x), (codes_y, scale_y, error_y) = quantise(
            x
        ), quantise(y)
        estimate = scale_x * scale_y * (codes_x.astype(int) @ codes_y)
        cosine = x @ y / np.sqrt(x @ x * (y @ y))
        assert abs(cosine - estimate) <= error_x + error_y + error_x * error_y + 1e-15


@pytest.mark.parametrize(("width", "tile_values"), [(6, 200), (1100, 1 << 22)])
def test_matches_brute_force_near_similarity_threshold(frame, width, tile_values):
    rng = np.random.default_rng(width)
    centroids = rng.normal(size=(10, width))
    vectors = centroids[rng.integers(10, size=200)] + rng.normal(size=(200, width)) / 3
    vectors[150:] = vectors[rng.integers(5, size=50)]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    roots = find_connected_components(range(200), lambda i, j: cosines[i, j] >= 0.9)
    degrees = ((cosines >= 0.9).sum(axis=1) - 1).tolist()
    assert (np.abs(cosines - 0.9) < 0.002).sum() > 10

    vectors_df = frame(VECTORS_SCHEMA, *enumerate(vectors.tolist()))
    groups = embedding_duplicates(vectors_df, tile_values=tile_values)

    assert to_multiset(groups) == to_multiset(
        (n, degrees[n], roots[n], n == roots[n]) for n in range(200)
    )


def test_counts_edges_in_large_cluster_without_materialising_pairs(frame):
    vectors = 1 + np.random.default_rng(0).normal(size=(5000, 4)) / 50
    groups = embedding_duplicates(frame(VECTORS_SCHEMA, *enumerate(vectors.tolist())))
    assert to_multiset(groups.select("n_links", "component_id")) == {(4999, 0): 5000}


@pytest.mark.usefixtures("either_join")
def test_handles_edge_case_rows(frame):
    invalid = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
    ]
    duplicates = [
        (21, [1.0, 1.0]),
        (21, [1.0, 1.0]),
        (20, [1e300, 1e300]),
        (None, [1e-300, 1e-300]),
    ]
    df = frame(
        VECTORS_SCHEMA,
        *enumerate(invalid),
        *duplicates,
        (30, [1.0, 1.0, 0.0]),
        (31, [-1.0, -1.0])
    )
    assert to_multiset(embedding_duplicates(with_clashing_columns(df))) == to_multiset(
        [(vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid)), 30, 31)]
        + [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in duplicates]
    )


def test_empty_input_returns_no_rows(frame):
    assert embedding_duplicates(frame(VECTORS_SCHEMA)).isEmpty()
