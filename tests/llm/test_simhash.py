import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from musterroll.llm import queries
from musterroll.llm.forest import DisjointSet
from musterroll.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicates,
    find_spanning_edges,
)
from musterroll.sources.scratch import ScratchFolder
from tests.llm.corpus import (
    find_connected_components,
    run_corpus_sql,
    generate_random_text,
)
from tests.support import to_multiset, settings


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    majority_bits = (bits.count("1") > len(bits) / 2 for bits in zip(*hashes))
    return sum(is_set << 63 - i for i, is_set in enumerate(majority_bits))


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "one",
        "Two WORDS",
        "a b c d",
        "É é\x1c b\vc\fd\re",
        "go on " * 40_000 + "x",
    ],
    ids=lambda text: repr(text[:12]),
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    ids, texts = zip(
        *run_corpus_sql(data_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    )
    fingerprints = np.array([fingerprint(text.encode()) for text in texts]).view(
        np.uint64
    )
    disjoint_set = DisjointSet(len(ids))
    for i, value in enumerate(fingerprints):
        neighbours = np.flatnonzero(np.bitwise_count(fingerprints ^ value) <= 3)
        disjoint_set.unite(neighbours, np.full(len(neighbours), i))
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        (ids[root] for root in disjoint_set.roots),
    )

    assert len(set(disjoint_set.roots)) < len(set(fingerprints))
    assert to_multiset(queries.simhash_near_duplicates(spark, data_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(("limit", "part_rows"), [(3, 512), (3, 4), (5, 16), (0, 4)])
def test_spanning_edges_preserve_components_within_hamming_limit(
    spark, frame, limit, part_rows
):
    rng = Random(limit)
    fingerprints = [0, -1, -(2**63), *(rng.getrandbits(63) for _ in range(5))]
    for _ in range(250):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(63), rng.randint(1, limit + 2))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = sorted(set(fingerprints))
    fingerprints_df = frame("fingerprint long", *zip(fingerprints))

    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    with settings(spark, small_batch_conf), ScratchFolder(spark, "test") as scratch:
        edges = set(
            map(
                frozenset,
                find_spanning_edges(
                    fingerprints_df, limit, scratch, part_rows
                ).collect(),
            )
        )

    expected = find_connected_components(
        fingerprints, lambda a, b: distance(a, b) <= limit
    )
    assert (
        find_connected_components(fingerprints, lambda a, b: {a, b} in edges)
        == expected
    )


@pytest.mark.usefixtures("either_join")
def test_keeps_one_row_per_component_for_edge_case_rows(docs_of):
    long_text = generate_random_text(Random(0), 3000)
    unrelated_text = generate_random_text(Random(1), 50)
    docs = docs_of(
        *[(3, None), (2, ""), (None, " ")],
        *[
            (5, long_text + " more"),
            (4, long_text.replace("a", "A")),
            (4, long_text.replace("a", "A")),
        ],
        (None, unrelated_text),
    )
    groups = near_duplicates(docs).select("doc_id", "component_id", "kept")
    assert to_multiset(groups) == to_multiset(
        [(3, 2, False), (2, 2, True), (None, 2, False), (None, None, True)]
        + [(5, 4, False), (4, 4, True), (4, 4, False)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "row")) == to_multiset(
        (n, "extra") for n in (2, 4, None)
    )


def test_empty_input_returns_no_rows(docs_of):
    assert near_duplicates(docs_of()).isEmpty()
