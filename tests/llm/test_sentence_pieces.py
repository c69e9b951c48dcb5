import struct
from itertools import islice
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from musterroll.llm import queries
from musterroll.llm.piece_lattice import Lattice, Vocabulary
from musterroll.llm.sentence_pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_pieces,
    explode_segmentations,
)
from musterroll.llm.vocabularies import read_vocabulary
from tests.llm.corpus import run_corpus_sql, generate_random_text
from tests.support import to_multiset


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_vocabulary(None, DEFAULT_MODEL))


def build_unigram_model(scores):
    """Manually serialise a unigram model protobuf containing <unk> and the given pieces."""

    def serialise(piece, score, piece_type):
        fields = b"\x0a%c%b\x15%b\x18%c" % (
            len(piece),
            piece,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(fields), fields)

    return serialise(b"<unk>", 0, 2) + b"".join(
        serialise(p.encode(), s, 1) for p, s in scores.items()
    )


def test_lattice_enumerates_all_segmentations_in_cost_order():
    vocabulary = Vocabulary(read_vocabulary(None, DEFAULT_MODEL))

    def iter_segmentations(text):
        if not text:
            yield []
        for end in range(1, len(text) + 1):
            if text[:end] in vocabulary.pieces:
                piece_id = vocabulary.pieces[text[:end]]
                yield from (
                    [piece_id, *suffix_ids]
                    for suffix_ids in iter_segmentations(text[end:])
                )

    words = [b" there", " né".encode(), b"  aaa"]
    expected = sorted(
        (vocabulary.costs[ids].sum(), ids)
        for ids in iter_segmentations(b"".join(words))
    )
    lattice = Lattice(vocabulary, pa.array([b" before", *words, b" after"]))

    actual = [(cost, sum(path, [])) for cost, path in lattice.paths(1, 4)]

    assert [cost for cost, _ in actual] == [cost for cost, _ in expected]
    assert sorted(actual) == expected
    _, costs, margins = lattice.best_paths()
    for word_index in range(5):
        (best_cost, _), (second_best_cost, _) = islice(
            lattice.paths(word_index, word_index + 1), 2
        )
        assert (costs[word_index], margins[word_index]) == (
            best_cost,
            second_best_cost - best_cost,
        )


@pytest.mark.parametrize(
    "across_words", [[], ["b▁a", "a▁"]], ids=["words", "whole texts"]
)
def test_unigram_n_best_matches_sentencepiece(docs_of, tmp_path, across_words):
    rng = Random(0)
    pieces = [
        "▁",
        "a",
        "b",
        "é",
        "ab",
        "▁a",
        "▁ab",
        "ba",
        "bé",
        "abé",
        "aaa",
        *across_words,
    ]
    path = tmp_path / "unigram.model"
    path.write_bytes(
        build_unigram_model({piece: -rng.uniform(1, 5) for piece in pieces})
    )
    processor = SentencePieceProcessor(model_file=str(path))
    texts = [
        "".join(rng.choices("aabé ", k=rng.randint(1, 60))) + "a" for _ in range(40)
    ]

    rows = explode_segmentations(
        encode_pieces(docs_of(*enumerate(texts)), str(path), n_best=5)
    ).collect()

    for doc_id, text in enumerate(texts):
        actual = sorted(row for row in rows if row.doc_id == doc_id)
        expected_scores = [
            sum(map(processor.get_score, ids))
            for ids in processor.nbest_encode(text, nbest_size=5)
        ]
        assert [row.score for row in actual] == pytest.approx(expected_scores, abs=1e-3)
        assert [
            sum(map(processor.get_score, row.ids)) for row in actual
        ] == pytest.approx(expected_scores, abs=1e-3)
        assert len({tuple(row.ids) for row in actual}) == len(actual)
        assert {processor.decode(row.ids) for row in actual} == {
            processor.decode(processor.encode(text))
        }


def test_all_segmentations_round_trip_for_edge_case_rows(docs_of, library):
    texts = [
        None,
        "",
        " ",
        "  two  spaces ",
        "tab\tline\r\nnul\0",
        "𠀀 ﬁ 😀",
        "<s> <0x41>",
    ]
    texts += ["a" * 70_000, generate_random_text(Random(0), 50_000)]
    rows = [*enumerate(texts), (None, "same"), (None, "same")]
    encoded = encode_pieces(docs_of(*rows, (-1, "a▁b ▁")), n_best=3)

    assert to_multiset(encoded.select("round_trip")) == {(True,): len(rows) + 1}
    assert to_multiset(encoded.filter("n_pieces = 0").select("doc_id")) == to_multiset(
        [(0,), (1,)]
    )
    segmentations = explode_segmentations(encoded.filter("doc_id IS DISTINCT FROM -1"))
    expected = {(doc_id, text or "") for doc_id, text in rows}
    assert {
        (row.doc_id, library.decode(row.ids)) for row in segmentations.collect()
    } == expected
    assert (
        set(to_multiset(decode_pieces(segmentations).select("doc_id", "text")))
        == expected
    )
    assert encode_pieces(docs_of()).isEmpty()


def test_decode_handles_null_special_and_invalid_ids(frame, library):
    invalid_byte_id = library.piece_to_id("<0xFF>")
    unk_text = library.decode([library.unk_id()])
    id_lists = [
        None,
        [],
        [1, *library.encode("hi"), 2],
        [invalid_byte_id],
        [None],
        [-1],
        [10**6],
    ]
    decoded = decode_pieces(frame("doc_id long, ids array<int>", *enumerate(id_lists)))
    assert to_multiset(decoded) == to_multiset(
        enumerate(["", "", "hi", "�", *[unk_text.lstrip()] * 3])
    )


def test_query_round_trips_with_token_count_close_to_bpe(spark, sample, library):
    texts = dict(run_corpus_sql(sample, "SELECT doc_id, text FROM documents"))
    rows = queries.piece_encodings(spark, sample).collect()
    assert {row.doc_id: library.decode(row.ids) for row in rows} == texts
    bpe_token_count = sum(map(len, library.encode(list(texts.values()))))
    assert sum(row.n_pieces for row in rows) == pytest.approx(bpe_token_count, rel=0.02)
