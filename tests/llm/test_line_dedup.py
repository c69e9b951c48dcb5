import re
import struct
from contextlib import redirect_stdout
from io import StringIO
from random import Random

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import lit

from musterroll.llm import line_dedup, queries
from musterroll.llm.line_dedup import SimilarityConfig, dedup_lines, drop_repeated_lines
from musterroll.sources.scratch import ScratchFolder
from tests.llm.corpus import (
    find_connected_components,
    run_corpus_sql,
    generate_random_text,
)
from tests.support import to_multiset, get_non_adaptive_plan, settings


def shingles(line):
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def reference_deduplicate_lines(texts):
    lines = [
        (doc_id, line) for doc_id, text in enumerate(texts) for line in text.split("\n")
    ]
    shingle_sets = [shingles(line) for _, line in lines]
    roots = find_connected_components(
        shingle_sets, lambda a, b: len(a & b) / len(a | b) >= 0.8
    )
    retained = [lines[root] for root in sorted(set(roots))]
    return [
        "\n".join(line for line_doc_id, line in retained if line_doc_id == doc_id)
        for doc_id in range(len(texts))
    ]


@pytest.mark.usefixtures("either_join")
def test_transitive_near_duplicates_match_brute_force(docs_of):
    rng = Random(0)
    lines = [generate_random_text(rng, n_words) for n_words in (12, 20, 30, 60)]
    for _ in range(236):
        chars = list(rng.choice(lines))
        for _ in range(rng.randint(0, 3)):
            chars[rng.randrange(len(chars))] = rng.choice("XY𠀀")
        lines.append("".join(chars))
    rng.shuffle(lines)
    texts = ["\n".join(lines[i::30]) for i in range(30)]
    # With these LSH bands, the false negative rate at the threshold is about one in a billion.
    config = SimilarityConfig(bands=20, band_rows=2, part_rows=10)

    result = dedup_lines(docs_of(*enumerate(texts)), config)

    assert to_multiset(result.select("doc_id", "text")) == to_multiset(
        enumerate(reference_deduplicate_lines(texts))
    )


def test_default_lsh_bands_have_high_recall_at_threshold(docs_of):
    lines = [generate_random_text(Random(seed), 40)[:107] for seed in range(400)]
    at_threshold, below_threshold = (
        [f"{line}\n{line[:end]}" for line in lines] for end in (87, 86)
    )
    result = dedup_lines(
        docs_of(*enumerate(at_threshold[:300] + below_threshold[300:]))
    )
    deduplicated_ids = [
        row.doc_id for row in result.collect() if row.removed_lines == [1]
    ]
    assert len(deduplicated_ids) >= 294 and max(deduplicated_ids) < 300


def test_handles_edge_case_rows(docs_of):
    long_text = generate_random_text(Random(0), 30_000)
    docs = docs_of(
        *[
            (1, None),
            (2, ""),
            (3, "ok\n\n \t\nok\n"),
            (4, "ok!\n\n \t"),
            (None, "ok!\nnew"),
        ],
        *[(5, "twice"), (5, "twice"), (6, long_text), (7, long_text + " end")],
    ).withColumn("n_chars", lit(-1))
    expected = [(1, "", 1), (2, "", 1), (3, "ok\n\n \t\n", 5)]
    expected += [(4, "ok!\n\n \t", 3), (None, "new", 2)]
    expected += [(5, "twice", 1), (5, "twice", 1), (6, long_text, 1), (7, "", 1)]
    assert to_multiset(dedup_lines(docs).drop("removed_lines")) == to_multiset(expected)

    deduplicated_df = drop_repeated_lines(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    unchanged = [(doc_id, -1) for doc_id in (1, 2, 4, 5, 5, 6)]
    assert to_multiset(deduplicated_df.select("doc_id", "n_chars")) == to_multiset(
        [*unchanged, (3, 7), (None, 3)]
    )


def test_query_removes_duplicate_lines_without_python_udfs(spark, sample, monkeypatch):
    plans, original_save = [], ScratchFolder.save

    def spy(scratch, rows):
        plans.append(get_non_adaptive_plan(rows))
        return original_save(scratch, rows)

    monkeypatch.setattr(ScratchFolder, "save", spy)
    result = queries.deduplicated_lines(spark, sample)

    plans.append(get_non_adaptive_plan(result))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))
    rows = result.collect()
    texts = dict(run_corpus_sql(sample, "SELECT doc_id, text FROM documents"))
    lines = [line for row in rows for line in row.text.split("\n") if line.strip()]
    assert len(rows) == len(texts) and len(lines) == len(set(lines))
    for row in rows:
        indexed_lines = enumerate(texts[row.doc_id].split("\n"))
        assert row.text == "\n".join(
            line for i, line in indexed_lines if i not in row.removed_lines
        )


def test_empty_input_returns_no_rows(docs_of):
    assert dedup_lines(docs_of()).isEmpty()


def test_codegen_methods_stay_within_jit_size_limit(spark, docs_of, monkeypatch):
    method_sizes = []
    original_save = ScratchFolder.save

    def spy(scratch, rows):
        with redirect_stdout(StringIO()) as codegen_output:
            rows.explain("codegen")
        method_sizes.extend(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output.getvalue()))
        )
        return original_save(scratch, rows)

    monkeypatch.setattr(ScratchFolder, "save", spy)
    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, static_plan_conf):
        dedup_lines(docs_of((1, generate_random_text(Random(0), 20))))

    assert 0 < max(method_sizes) <= 8000


def test_rejected_candidate_pair_is_not_rechecked(docs_of, monkeypatch):
    input_counts = []
    original_parity_maps = line_dedup._parity_maps

    def spy(texts, config):
        input_counts.append(texts.count())
        return original_parity_maps(texts, config)

    monkeypatch.setattr(line_dedup, "_parity_maps", spy)
    line = generate_random_text(Random(0), 40)[:107]
    result = dedup_lines(
        docs_of((1, f"{line}\n{line[:86]}")), SimilarityConfig(bands=20, band_rows=2)
    )

    assert result.first().removed_lines == [] and input_counts == [0]


@pytest.mark.parametrize("count", [1, 40, 70])
def test_computes_minimum_hash_per_bin(frame, count):
    lines = [
        generate_random_text(Random(size), 200)[:size]
        for size in (*range(1, 18), 60, 600)
    ]
    rows = [(line_id, 1, line) for line_id, line in enumerate(lines)]
    bins = [f"bin_{bin_index}" for bin_index in range(count)]

    def reference_min_hashes(line):
        hashes = [
            xxhash.xxh64_intdigest(shingle.encode("utf-16-be"), 42)
            for shingle in shingles(line)
        ]
        for bin_index in range(count):
            bin_hashes = (
                value ^ 1 << 63 for value in hashes if (value >> 1) % count == bin_index
            )
            yield min(
                (value >> count.bit_length() + 1 for value in bin_hashes), default=None
            )

    result = line_dedup._compute_min_hashes(
        frame("id long, copies long, line string", *rows), bins, SimilarityConfig()
    )

    assert to_multiset(result) == to_multiset(
        (line_id, 1, *reference_min_hashes(line)) for line_id, _, line in rows
    )


@pytest.mark.usefixtures("either_join")
def test_skewed_and_small_shared_buckets_retain_all_members(spark):
    bands = "-1L AS band_0", "if(id < 100, id div 2, id) AS band_1"
    signatures = spark.range(1000).selectExpr("id", "1L AS copies", *bands)
    expected = [(line_id, -1) for line_id in range(1000)] + [
        (line_id, line_id // 2) for line_id in range(100)
    ]
    with ScratchFolder(spark, "mates") as scratch:
        assert to_multiset(
            line_dedup._find_shared_buckets(signatures, scratch).drop("lines")
        ) == to_multiset(expected)


def test_candidate_line_lookup_does_not_shuffle_texts(spark, sample, monkeypatch):
    plans, original_save = [], ScratchFolder.save

    def spy(scratch, rows):
        plans.append(get_non_adaptive_plan(rows))
        return original_save(scratch, rows)

    monkeypatch.setattr(ScratchFolder, "save", spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        queries.deduplicated_lines(spark, sample)

    _, second_scan_plan = (plan for plan in plans if "documents.parquet" in plan)
    assert not re.search("ShuffledHashJoin|SortMergeJoin", second_scan_plan)


@pytest.mark.parametrize("most", [1000, 0], ids=["full filter", "joined"])
def test_undersized_filter_does_not_change_results(docs_of, monkeypatch, most):
    monkeypatch.setattr(line_dedup, "_SIEVE_WORDS", 1)
    monkeypatch.setattr(line_dedup, "_MOST_IDS_PER_WORD", most)
    lines = [generate_random_text(Random(seed), 30) for seed in range(150)]
    lines += [line + "!" for line in lines[:50]] + lines[25:75]
    Random(0).shuffle(lines)
    texts = ["\n".join(lines[i::20]) for i in range(20)]

    result = dedup_lines(docs_of(*enumerate(texts)))

    assert to_multiset(result.select("doc_id", "text")) == to_multiset(
        enumerate(reference_deduplicate_lines(texts))
    )


def test_each_distinct_shingle_flips_one_parity_map_bit(frame):
    lines = [
        generate_random_text(Random(size), 200)[:size] for size in (*range(8, 18), 600)
    ] + ["ab" * 40]

    def reference_parity_map(line):
        bits = 0
        for shingle in shingles(line):
            bits ^= 1 << xxhash.xxh64_intdigest(shingle.encode("utf-32-be"), 42) % 2048
        return struct.unpack("<32q", bits.to_bytes(256, "little"))

    result = line_dedup._parity_maps(
        frame("id long, line string", *enumerate(lines)), SimilarityConfig()
    )

    expected = (
        (line_id, len(shingles(line)), *reference_parity_map(line))
        for line_id, line in enumerate(lines)
    )
    assert to_multiset(result) == to_multiset(expected)


@pytest.mark.parametrize("dictionaries", [True, False])
def test_scratch_dictionary_encoding_is_configurable(spark, dictionaries):
    with ScratchFolder(spark, "hashes", dictionaries=dictionaries) as scratch:
        (file,) = scratch.save(
            spark.range(0, 1000, 1, 1).selectExpr("id % 2 AS id")
        ).inputFiles()
        assert (
            pq.read_metadata(file).row_group(0).column(0).has_dictionary_page
            == dictionaries
        )
