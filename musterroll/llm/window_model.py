"""A text classifier that scores overlapping windows of words and returns the maximum score.

Each word is represented by its own embedding concatenated with the pooled embeddings of its
character n-grams, so unseen inflections and compounds of a known word are recognised. Labels apply
to whole texts, and the network is trained on each text's highest-scoring window.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from musterroll.llm import gru
from musterroll.llm.tasks import unflatten_bytes, flatten_bytes, lengths_to_offsets

_IS_WORD_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
_GRAM_BYTES = (4, 5, 6, 8)
_WINDOW_BATCH_SIZE = 512
_PADDING, _UNKNOWN = 0, 1


@dataclass(frozen=True)
class Hyperparameters:
    """Network architecture and training settings.

    The vocabulary contains the ``common_words`` most frequent words, plus terms that are
    significantly more frequent in the positive class: up to ``telling_terms`` words and up to
    ``telling_terms`` n-grams of each length.
    """

    window: int = 128
    stride: int = 96
    embedding: int = 8
    hidden: int = 16
    common_words: int = 200
    telling_terms: int = 2000
    steps: int = 200
    batch: int = 32
    rate: float = 0.01
    word_dropout: float = 0.15
    embedding_decay: float = 40.0
    label_noise: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class _TokenisedTexts:
    """Texts split into lower-case words and dictionary-encoded as indices into ``distinct``."""

    distinct: pa.Array
    sequence: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        data, text_offsets = flatten_bytes(pc.utf8_lower(texts))
        in_word = _IS_WORD_BYTE[data]
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        words = unflatten_bytes(
            data[in_word], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
        )

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the integer-packed n-grams of space-padded words and their word indices, per n."""
        data, offsets = flatten_bytes(self.distinct)
        padded = np.insert(data, np.append(offsets, [offsets[-1]] * 8), ord(" "))
        lengths = np.diff(offsets) + 1
        word_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        remaining_bytes = (
            np.cumsum(lengths)[word_indices] + 1 - np.arange(len(word_indices))
        )
        packed = np.ndarray(len(word_indices), "<u8", padded, strides=(1,)).copy()
        for length in _GRAM_BYTES:
            in_bounds = remaining_bytes >= length
            yield packed[in_bounds] & np.uint64((1 << 8 * length) - 1), word_indices[
                in_bounds
            ]


@dataclass(frozen=True)
class _Inputs:
    """Texts encoded as sequences of row indices into an input embedding matrix.

    Each distinct word gets a row if the word or any of its n-grams is in the vocabulary.
    """

    sequence: np.ndarray
    offsets: np.ndarray
    word_ids: np.ndarray
    gram_rows: np.ndarray
    gram_ids: np.ndarray

    def embed(self, weights: gru.Weights) -> np.ndarray:
        """Return each row's word embedding concatenated with its pooled n-gram embeddings."""
        ngram_vectors = weights["grams"][self.gram_ids] * self._gram_shares()
        pooled = _sum_by(self.gram_rows, ngram_vectors, len(self.word_ids))
        return np.hstack([weights["words"][self.word_ids], pooled])

    def embedding_gradients(
        self, weights: gru.Weights, row_grads: np.ndarray
    ) -> gru.Weights:
        """Backpropagate ``row_grads`` through `embed` to the word and n-gram embeddings."""
        word_grads, pooled_grads = np.hsplit(row_grads, 2)
        ngram_grads = pooled_grads[self.gram_rows] * self._gram_shares()
        return {
            "words": _sum_by(self.word_ids, word_grads, len(weights["words"])),
            "grams": _sum_by(self.gram_ids, ngram_grads, len(weights["grams"])),
        }

    def _gram_shares(self) -> np.ndarray:
        return np.bincount(self.gram_rows)[self.gram_rows, None] ** -0.5

    def windows(
        self, text_ids: np.ndarray, hparams: Hyperparameters
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's start offset and the index of its text within ``text_ids``.

        The last window of each text is aligned with the end of that text.
        """
        lengths = self.offsets[text_ids + 1] - self.offsets[text_ids]
        max_starts = np.maximum(lengths - hparams.window, 0)
        window_counts = np.where(lengths > 0, -(-max_starts // hparams.stride) + 1, 0)
        text_indices = np.repeat(np.arange(len(text_ids)), window_counts)
        window_indices = (
            np.arange(len(text_indices))
            - lengths_to_offsets(window_counts)[text_indices]
        )
        relative_starts = np.minimum(
            window_indices * hparams.stride, max_starts[text_indices]
        )
        return self.offsets[text_ids[text_indices]] + relative_starts, text_indices

    def read(
        self, starts: np.ndarray, text_ids: np.ndarray, hparams: Hyperparameters
    ) -> np.ndarray:
        """Return the padded row indices of the given windows, with shape (position, window)."""
        positions = starts + np.arange(hparams.window)[:, None]
        rows = self.sequence.take(positions, mode="clip")
        return np.where(positions < self.offsets[text_ids + 1], rows, _PADDING)


@dataclass(frozen=True)
class WindowModel:
    """A trained sliding-window classifier whose size is bounded by its `Hyperparameters`."""

    design: Hyperparameters
    words: pa.Array
    grams: pa.Array
    weights: gru.Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum window probability for each text, or zero if it has no words."""
        inputs = self._inputs(_TokenisedTexts.of(texts))
        vectors = inputs.embed(self.weights)
        starts, text_indices = inputs.windows(np.arange(len(texts)), self.design)
        logits = np.full(len(texts), -np.inf)
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            rows = inputs.read(starts[batch], text_indices[batch], self.design)
            output = gru.forward(
                self.weights, vectors.take(rows, axis=0), rows != _PADDING
            )
            np.maximum.at(logits, text_indices[batch], output.logits)
        return gru.sigmoid(logits)

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        hparams: Hyperparameters = Hyperparameters(),
        prior_shift: float = 0,
    ) -> Self:
        """Train a model on texts with binary (0 or 1) labels.

        ``prior_shift`` is added to every logit to correct for class sampling bias. If the texts
        that contain words do not cover both classes, the model predicts a constant for any text
        with words: the only label seen, or 0 if there is none.
        """
        rng = np.random.default_rng(hparams.seed)
        tokens = _TokenisedTexts.of(texts)
        example_ids = _deduplicate_examples(tokens, labels)
        word_vocab, word_log_ratios, ngram_vocab, ngram_log_ratios = _build_vocabulary(
            tokens, example_ids, labels, hparams
        )
        weights = gru.init_weights(2 * hparams.embedding, hparams.hidden, rng)
        # Initialise embeddings from their log rate ratios, in the direction that raises the logit.
        candidate_weights = weights["input"][:, 2 * hparams.hidden :].reshape(
            2 * hparams.hidden, -1
        )
        word_direction, ngram_direction = np.split(
            weights["output"] @ candidate_weights, 2
        )
        weights["words"] = np.outer(
            np.append(0, word_log_ratios) / 8, word_direction
        ).astype(np.float32)
        weights["grams"] = np.outer(ngram_log_ratios / 8, ngram_direction).astype(
            np.float32
        )

        model = cls(hparams, word_vocab, ngram_vocab, weights)
        if len(set(labels[example_ids])) == 2:
            model._train(model._inputs(tokens), example_ids, labels, rng)
            weights["bias"] += prior_shift
        else:
            weights["output"][:] = 0
            weights["bias"][:] = 40 if labels[example_ids].any() else -40
        return model

    def _inputs(self, tokens: _TokenisedTexts) -> _Inputs:
        word_ids = _lookup_indices(tokens.distinct, self.words) + 1
        ngram_ids, ngram_words = [], []
        for ngrams, word_indices in tokens.grams():
            ids = _lookup_indices(pa.array(ngrams), self.grams)
            ngram_ids.append(ids[ids >= 0])
            ngram_words.append(word_indices[ids >= 0])
        ngram_ids = np.concatenate(ngram_ids)
        ngram_words = np.concatenate(ngram_words)
        has_embedding = word_ids > 0
        has_embedding[ngram_words] = True
        rows = np.where(
            has_embedding, _UNKNOWN + np.cumsum(has_embedding), _UNKNOWN
        ).astype(np.int32)
        word_ids = np.append([0, 0], word_ids[has_embedding])
        return _Inputs(
            rows[tokens.sequence],
            tokens.offsets,
            word_ids,
            rows[ngram_words],
            ngram_ids,
        )

    def _train(
        self,
        inputs: _Inputs,
        example_ids: np.ndarray,
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Train on class-balanced batches, then correct the bias for the actual class ratio.

        Most examples soon have near-zero gradients, so sampling is weighted by the magnitude of
        each example's most recent gradient.
        """
        hparams, weights = self.design, self.weights
        optimiser = gru.Adam(weights)
        initial_embeddings = {name: weights[name].copy() for name in ("words", "grams")}
        ids_by_class = [example_ids[labels[example_ids] == label] for label in (0, 1)]
        priorities = np.full(len(labels), 0.3)

        def sample_examples(ids: np.ndarray) -> np.ndarray:
            return rng.choice(
                ids, hparams.batch // 2, p=priorities[ids] / priorities[ids].sum()
            )

        for step in range(hparams.steps):
            text_ids = np.concatenate([sample_examples(ids) for ids in ids_by_class])
            starts, text_indices = inputs.windows(text_ids, hparams)
            rows = inputs.read(starts, text_ids[text_indices], hparams)
            # Word dropout forces the network to learn every discriminative word. It is disabled
            # halfway through because training must finish on unmodified texts.
            dropout_rate = hparams.word_dropout if 2 * step < hparams.steps else 0
            rows[(rng.random(rows.shape) < dropout_rate) & (rows != _PADDING)] = (
                _UNKNOWN
            )
            vectors = inputs.embed(weights)

            chunks = np.array_split(rows, -(-len(starts) // _WINDOW_BATCH_SIZE), axis=1)
            outputs = (
                gru.forward(weights, vectors[chunk], chunk != _PADDING)
                for chunk in chunks
            )
            logits = [output.logits for output in outputs]
            ranked_windows = np.lexsort([-np.concatenate(logits), text_indices])
            rows = rows[
                :,
                ranked_windows[np.searchsorted(text_indices, np.arange(len(text_ids)))],
            ]

            output = gru.forward(
                weights, vectors[rows], rows != _PADDING, training=True
            )
            logit_grads = _loss_gradients(
                output.logits, labels[text_ids], hparams.label_noise
            )
            priorities[text_ids] = np.abs(logit_grads) + 0.02
            weight_grads, input_grads = gru.compute_gradients(
                weights, output, logit_grads / len(text_ids)
            )
            row_grads = _sum_by(
                rows.ravel(), input_grads.reshape(rows.size, -1), len(vectors)
            )
            weight_grads |= inputs.embedding_gradients(weights, row_grads)
            learning_rate = hparams.rate * min(1, 2 * (1 - step / hparams.steps))
            optimiser.step(weight_grads, learning_rate)
            # Decay embeddings towards their initial values to avoid overfitting individual texts.
            for name, initial in initial_embeddings.items():
                weights[name] += (
                    learning_rate * hparams.embedding_decay * (initial - weights[name])
                )
        weights["bias"] += np.log(len(ids_by_class[1]) / len(ids_by_class[0]))


def _loss_gradients(
    logits: np.ndarray, labels: np.ndarray, label_noise: float
) -> np.ndarray:
    """Return the gradient of the cross-entropy loss with respect to the logits.

    The loss models label noise, so the gradient vanishes for examples that appear mislabelled.
    """
    probs = gru.sigmoid(logits)
    noisy_probs = np.clip(label_noise + (1 - 2 * label_noise) * probs, 1e-6, 1 - 1e-6)
    noisy_prob_grads = (noisy_probs - labels) / (noisy_probs * (1 - noisy_probs))
    return (noisy_prob_grads * (1 - 2 * label_noise) * probs * (1 - probs)).astype(
        np.float32
    )


def _lookup_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set=vocabulary).fill_null(-1).to_numpy()


def _sum_by(group_ids: np.ndarray, vectors: np.ndarray, n_groups: int) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, col, n_groups) for col in vectors.T], 1
    ).astype(np.float32)


def _deduplicate_examples(tokens: _TokenisedTexts, labels: np.ndarray) -> np.ndarray:
    """Return the indices of texts with words, dropping near-duplicates by word-bigram MinHash.

    Duplicates would make the rare words of a single text appear predictive of its label.
    """
    word_hashes = np.random.default_rng(0).integers(
        1 << 62, size=(2, len(tokens.distinct))
    )
    first_by_key = {}
    for text_id, sequence in enumerate(np.split(tokens.sequence, tokens.offsets[1:-1])):
        if len(sequence):
            minhash = (
                word_hashes[0, sequence] ^ word_hashes[1, np.roll(sequence, 1)]
            ).min()
            first_by_key.setdefault(
                (minhash, labels[text_id], len(sequence).bit_length()), text_id
            )
    return np.fromiter(first_by_key.values(), np.int64)


def _build_vocabulary(
    tokens: _TokenisedTexts,
    example_ids: np.ndarray,
    labels: np.ndarray,
    hparams: Hyperparameters,
) -> tuple[pa.Array, np.ndarray, pa.Array, np.ndarray]:
    """Return the words and n-grams to embed, with their log rate ratios between the classes."""
    counts = np.zeros((2, len(tokens.distinct)), np.float32)
    for i in example_ids:
        counts[
            labels[i], tokens.sequence[tokens.offsets[i] : tokens.offsets[i + 1]]
        ] += 1
    positive_share = (counts[1].sum() + 1) / (counts.sum() + 2)

    term_ids, log_ratios = _select_discriminative_terms(
        counts, positive_share, hparams.telling_terms
    )
    selected_words = np.union1d(
        term_ids, np.argsort(-counts.sum(0), stable=True)[: hparams.common_words]
    )
    word_log_ratios = np.zeros(len(selected_words))
    word_log_ratios[np.searchsorted(selected_words, term_ids)] = log_ratios

    selected_ngrams, ngram_log_ratios = [], []
    for ngrams, word_indices in tokens.grams():
        ngrams = pa.array(ngrams).dictionary_encode()
        ngram_counts = np.array(
            [np.bincount(ngrams.indices, row[word_indices]) for row in counts]
        )
        term_ids, log_ratios = _select_discriminative_terms(
            ngram_counts, positive_share, hparams.telling_terms
        )
        selected_ngrams.append(ngrams.dictionary.take(term_ids))
        ngram_log_ratios.append(log_ratios)
    return (
        tokens.distinct.take(selected_words),
        word_log_ratios,
        pa.concat_arrays(selected_ngrams),
        np.concatenate(ngram_log_ratios),
    )


def _select_discriminative_terms(
    counts: np.ndarray, positive_share: float, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and log rate ratios of the terms most associated with the positive class.

    A term must be over eight times as frequent in that class and pass a Bonferroni-corrected G-test.
    """
    exposure = np.array([[1 - positive_share], [positive_share]])
    expected = np.maximum(counts.sum(axis=0), 1) * exposure
    g_scores = (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    neg_log_rate, pos_log_rate = np.log(counts / exposure + 1)
    n_tests = np.count_nonzero(counts.sum(axis=0) > 1)
    significant = np.flatnonzero(
        (g_scores > np.log(n_tests + 1)) & (pos_log_rate - neg_log_rate > np.log(8))
    )
    top_terms = significant[np.argsort(-g_scores[significant], stable=True)[:max_terms]]
    return top_terms, (pos_log_rate - neg_log_rate)[top_terms]
