"""Encode documents into their N best SentencePiece segmentations, and decode them again."""

from functools import lru_cache, partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    array_size,
    coalesce,
    concat,
    lit,
    make_valid_utf8,
    posexplode,
    reverse,
)

from musterroll.llm.piece_lattice import COST_UNIT, UNREACHABLE, Lattice, Vocabulary
from musterroll.llm.steps import text_or_empty
from musterroll.llm.tasks import (
    unflatten_bytes,
    map_arrow_columns,
    flatten_bytes,
    lengths_to_offsets,
    spans,
)
from musterroll.llm.vocabularies import read_vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"

_LATTICE_BYTES = 1 << 16
_ENCODED_SCHEMA = """
    ids array<int>, n_pieces long, score double, round_trip boolean,
    alternatives array<struct<
        score: double, changes: array<struct<start: int, length: int, ids: array<int>>>
    >>
"""


def encode_pieces(
    docs: DataFrame, model_file: str | None = None, *, n_best: int = 4
) -> DataFrame:
    """Find the ``n_best`` segmentations of each full text, ranked by total piece score.

    Returns, for every row of ``docs`` (doc_id, text): ``doc_id``; the best ``ids`` with their
    ``n_pieces`` and ``score``; ``round_trip``, whether they decode to exactly the text; and the
    next best as ``alternatives``. Alternatives differ from the best in only a few words, so each is
    stored as its ``score`` and its ``changes`` to ``ids``; `explode_segmentations` expands them.

    With a BPE model, the best path decodes to the same text as the model's own encoding, but piece
    boundaries may differ. Ties go to the path with the longer final piece. A null or empty text has
    one segmentation with no ids. Duplicate rows get the same result.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    encode_batch = partial(_encode, read_vocabulary(model_file, DEFAULT_MODEL), n_best)
    return map_arrow_columns(texts, encode_batch, ["text"], _ENCODED_SCHEMA)


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Expand the output of `encode_pieces` to one row per segmentation.

    Returns ``doc_id``, a zero-based ``rank``, ``score`` and ``ids``.
    """

    def apply_change(ids: Column, change: Column) -> Column:
        suffix = F.slice(ids, change["start"] + change["length"] + 1, array_size(ids))
        return concat(F.slice(ids, 1, change["start"]), change["ids"], suffix)

    choices = array_prepend("alternatives", lit(None))
    ranked = encoded.select(
        "doc_id", "score", "ids", posexplode(choices).alias("rank", "choice")
    )
    return ranked.select(
        "doc_id",
        "rank",
        coalesce("choice.score", "score").alias("score"),
        coalesce(
            aggregate(reverse("choice.changes"), "ids", apply_change), "ids"
        ).alias("ids"),
    )


def decode_pieces(df: DataFrame, model_file: str | None = None) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, overwriting any existing ``text``.

    A null ``ids`` array decodes to an empty string. Control pieces are skipped, out-of-vocabulary
    ids map to the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    decode_batch = partial(_decode, read_vocabulary(model_file, DEFAULT_MODEL))
    return map_arrow_columns(df.drop("text"), decode_batch, ["ids"], "text string")


@lru_cache(maxsize=1)
def _load_vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _decode(model: bytes, ids: pa.ListArray) -> tuple[list[str]]:
    return (_load_vocabulary(model).decode(ids),)


def _encode(model: bytes, n_best: int, texts: pa.Array) -> tuple:
    """Encode a batch of texts. No piece spans two words, so each distinct word is solved once."""
    vocabulary, texts = _load_vocabulary(model), texts.to_pylist()
    words, word_indices, bounds = _index_words(vocabulary, texts)
    sizes = np.diff(flatten_bytes(words)[1])
    chunks = [words[start:end] for start, end in spans(sizes, _LATTICE_BYTES)] or [
        words
    ]
    word_pieces, costs, margins = zip(
        *(Lattice(vocabulary, chunk).best_paths() for chunk in chunks)
    )

    encoded_words = pa.concat_arrays(word_pieces).take(word_indices)
    piece_offsets = encoded_words.offsets.to_numpy()
    ids = pa.ListArray.from_arrays(piece_offsets[bounds], encoded_words.values)
    totals = np.diff(lengths_to_offsets(np.concatenate(costs)[word_indices])[bounds])

    # Search only the n_best - 1 words with the smallest margins. Changing each of them alone
    # already gives n_best - 1 alternatives at least as good as any that changes another word.
    margins = np.concatenate(margins)[word_indices]
    candidates = [
        low + _smallest_margin_indices(margins[low:high], n_best - 1)
        for low, high in pairwise(bounds)
    ]
    positions = np.concatenate(candidates)
    lattice = Lattice(vocabulary, words.take(word_indices[positions]))
    best = encoded_words.take(positions).to_pylist()
    starts = piece_offsets[positions].tolist()

    alternatives = []
    ranges = pairwise(
        lengths_to_offsets([len(indices) for indices in candidates]).tolist()
    )
    for (first, last), total, doc_offset in zip(
        ranges, totals.tolist(), ids.offsets.to_pylist()
    ):
        paths = list(islice(lattice.paths(first, last), n_best))
        other_paths = [(cost, path) for cost, path in paths if path != best[first:last]]
        relative_starts = [start - doc_offset for start in starts[first:last]]
        alternatives.append(
            [
                (
                    _cost_to_score(total + cost - paths[0][0]),
                    _changes(relative_starts, best[first:last], path),
                )
                for cost, path in other_paths[: n_best - 1]
            ]
        )
    round_trip = [
        decoded == text for decoded, text in zip(vocabulary.decode(ids), texts)
    ]
    return ids, ids.value_lengths(), _cost_to_score(totals), round_trip, alternatives


def _index_words(
    vocabulary: Vocabulary, texts: list[str]
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Normalise texts and dictionary-encode their words, including leading spaces.

    Returns the distinct words, the dictionary index of each occurrence, and the text boundaries
    as offsets into those indices.
    """
    content, bounds = flatten_bytes(
        pa.array(map(vocabulary.normalise, texts), pa.large_binary())
    )
    is_word_start = np.zeros(len(content) + 1, bool)
    if vocabulary.words_are_separate:
        is_space = content == ord(" ")
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_word_start[bounds] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = unflatten_bytes(content, word_offsets).dictionary_encode()
    return (
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(word_offsets, bounds),
    )


def _smallest_margin_indices(margins: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of up to ``k`` smallest margins. Ties go to the lower index."""
    margins, selected = margins.copy(), []
    while (
        len(selected) < min(k, len(margins))
        and margins[index := margins.argmin()] < UNREACHABLE
    ):
        selected.append(index)
        margins[index] = UNREACHABLE
    return np.array(sorted(selected), np.int64)


def _changes(
    starts: list[int], best: list[list[int]], path: list[list[int]]
) -> list[tuple]:
    return [
        (start, len(old), new)
        for start, old, new in zip(starts, best, path)
        if old != new
    ]


def _cost_to_score(cost: int | np.ndarray) -> float | np.ndarray:
    return -cost * COST_UNIT
