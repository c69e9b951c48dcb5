from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import length

from musterroll.llm import queries
from musterroll.llm.mixing import cyclic_weights, plan_mix
from tests.llm.corpus import run_corpus_sql, generate_random_text, with_clashing_columns
from tests.support import to_multiset

DOCS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_target_sizes(sizes, weights):
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        uncapped = sizes.keys() - targets.keys()
        shares = {
            source: budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, budget = targets | capped, budget - sum(capped.values())


def test_query_meets_target_word_counts(spark, sample):
    docs = run_corpus_sql(sample, "SELECT doc_id, source, text FROM documents")
    usage = {row.doc_id: row for row in queries.source_mix(spark, sample).collect()}
    sizes, sampled_words = Counter(), Counter()
    for doc_id, source, text in docs:
        assert usage[doc_id].size == len(text.encode().split())
        assert usage[doc_id].taken <= 2 * usage[doc_id].size
        sizes[source] += usage[doc_id].size
        sampled_words[source] += usage[doc_id].taken

    targets = reference_target_sizes(
        sizes, dict(zip(sorted(sizes), [3, 1, 2] * len(sizes)))
    )
    assert any(targets[source] == 2 * size for source, size in sizes.items())
    assert sampled_words == pytest.approx(targets, abs=0.5)
    for doc_id, source, _ in docs:
        assert usage[doc_id][2:4] == (sizes[source], pytest.approx(targets[source]))


def test_assigns_weights_in_code_point_order_with_nulls_last(frame):
    sources = ["B", "a", "é", "￮", "𠀀", None]
    weights = cyclic_weights(frame("source string", *zip(sources * 2)), (3, 1, 2))
    assert to_multiset(weights) == to_multiset(zip(sources, [3.0, 1.0, 2.0] * 2))


@pytest.mark.usefixtures("either_join")
def test_schedule_interleaves_fixed_size_blocks_in_target_proportions(frame):
    rng = Random(0)
    rows = [
        (n, generate_random_text(rng, rng.randint(1, 40)), "abc"[n % 3])
        for n in range(300)
    ]
    shares = {"a": 0.6, "b": 0.3, "c": 0.1}

    def collect_schedule(docs):
        mix = plan_mix(
            docs, frame(WEIGHTS_SCHEMA, *shares.items()), volume=1, block_words=16
        )
        return sorted(mix.schedule().collect())

    segments = collect_schedule(frame(DOCS_WITH_SOURCE_SCHEMA, *rows))

    assert segments == collect_schedule(
        frame(DOCS_WITH_SOURCE_SCHEMA, *rows[::-1]).repartition(5)
    )
    block_sizes = Counter()
    blocks_per_source = Counter()
    for segment in segments:
        assert (
            segment.position == block_sizes[segment.slot, segment.source, segment.block]
        )
        block_sizes[segment.slot, segment.source, segment.block] += segment.words
    assert sum(n_words != 16 for n_words in block_sizes.values()) <= len(shares)
    for n_blocks, (_, source, block) in enumerate(block_sizes, 1):
        assert block == blocks_per_source[source]
        blocks_per_source[source] += 1
        assert all(
            abs(blocks_per_source[name] - share * n_blocks) < 4
            for name, share in shares.items()
        )


def test_handles_edge_case_rows(frame):
    long_text = "word\n " * 100_000
    docs = frame(
        DOCS_WITH_SOURCE_SCHEMA,
        *[
            (1, None, "empty"),
            (2, " ", "empty"),
            (3, "no weight", "other"),
            (4, long_text, "long"),
        ],
        *[(5, "a b", None), (5, "a b", None), (None, "c d e f", None), (6, "", None)],
    )
    docs = with_clashing_columns(docs).withColumn("n_chars", length("text"))
    weights = frame(
        WEIGHTS_SCHEMA, ("empty", 1.0), ("long", 1.0), (None, 1.0), ("absent", 9.0)
    )

    mix = plan_mix(docs, weights, volume=1.5)

    assert to_multiset(mix.usage()) == to_multiset(
        [(1, 0, 0, 0.0, 0), (2, 0, 0, 0.0, 0), (3, 2, 2, 0.0, 0), (6, 0, 8, 16.0, 0)]
        + [(5, 2, 8, 16.0, 4), (5, 2, 8, 16.0, 4), (None, 4, 8, 16.0, 8)]
        + [(4, 100_000, 100_000, 149_999.0, 149_999)]
    )
    mixed_df = mix.documents()
    truncated_text = ("word\n " * 49_999).rstrip()
    texts = (
        [(5, "a b")] * 4
        + [(None, "c d e f")] * 2
        + [(4, long_text), (4, truncated_text)]
    )
    assert mixed_df.dtypes == docs.dtypes
    assert to_multiset(mixed_df.select("doc_id", "text", "n_chars")) == to_multiset(
        (n, t, len(t)) for n, t in texts
    )


def test_empty_input_returns_no_rows(frame):
    assert queries.standard_mix(frame(DOCS_WITH_SOURCE_SCHEMA)).usage().isEmpty()
