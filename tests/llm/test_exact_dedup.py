from hashlib import sha256
from random import Random

import pytest

from musterroll.llm import queries
from musterroll.llm.exact_dedup import BASE, PRIMES, exact_duplicates, fingerprint_texts
from musterroll.sources.scratch import ScratchFolder
from tests.llm.corpus import DOCS_SCHEMA, run_corpus_sql, generate_random_text
from tests.support import to_multiset


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_query_matches_reference_sql(spark, sample):
    groups = queries.exact_duplicate_groups(spark, sample)
    assert [dtype for _, dtype in groups.dtypes] == [
        *["bigint"] * 3,
        "boolean",
        "string",
    ]
    assert to_multiset(groups) == to_multiset(
        run_corpus_sql(sample, queries.EXACT_DUPLICATE_GROUPS_SQL)
    )


@pytest.mark.usefixtures("either_join")
def test_handles_edge_case_rows(docs_of):
    docs = docs_of(
        *[(1, None), (2, ""), (3, " \t\n\v\f\r")],
        *[(6, "a b"), (5, "ab "), (None, " ab"), (4, "ab")],
        *[(7, "a b"), (7, "Ab"), (8, "twice"), (8, "twice")],
    )
    assert to_multiset(exact_duplicates(docs)) == to_multiset(
        [
            *[(doc_id, 3, 3, doc_id == 3, digest("")) for doc_id in (1, 2, 3)],
            *[(doc_id, 5, 4, doc_id == 5, digest("ab")) for doc_id in (4, 5, 6, None)],
            *[(7, 7, 1, True, digest(text)) for text in ("a b", "Ab")],
            *[(8, 8, 2, is_kept, digest("twice")) for is_kept in (True, False)],
        ]
    )


def test_combined_chunk_hashes_match_full_text_polynomial_hash(spark, frame):
    texts = ["", "abcde", "abcdef", "é𠀀 " * 9, generate_random_text(Random(0), 30)]

    def reference_fingerprint(text):
        content = "".join(text.split()).encode()
        value = sum(byte * BASE**i for i, byte in enumerate(content))
        return [*(value % prime for prime in PRIMES), len(content)]

    with ScratchFolder(spark, "test") as scratch:
        rows = fingerprint_texts(
            frame(DOCS_SCHEMA, *enumerate(texts)), scratch, 5, PRIMES
        ).collect()
    assert {row.doc_id: row.fingerprint for row in rows} == dict(
        enumerate(map(reference_fingerprint, texts))
    )


def test_fingerprint_collisions_do_not_merge_distinct_texts(docs_of):
    texts = ["same-a", "same-c", "same-e", "same -c", "same-a", "same-g"]
    groups = exact_duplicates(docs_of(*enumerate(texts)), chunk_bytes=2, primes=[2])
    assert to_multiset(groups.select("doc_id", "keep_id")) == to_multiset(
        enumerate([0, 3, 2, 3, 0, 5])
    )


def test_distinguishes_large_texts_differing_only_in_last_byte(docs_of):
    long_text = generate_random_text(Random(0), 1000) * 400
    docs = docs_of(
        (1, long_text + "x"),
        (2, long_text + "y"),
        (3, long_text.replace(" ", "\n\n") + "x"),
    )
    assert to_multiset(
        exact_duplicates(docs).select("doc_id", "keep_id")
    ) == to_multiset([(1, 3), (2, 2), (3, 3)])


def test_empty_input_returns_no_rows(docs_of):
    assert exact_duplicates(docs_of()).isEmpty()
