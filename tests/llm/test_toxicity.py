from random import Random
from zlib import crc32

import numpy as np
import pytest

from musterroll.llm import gru, queries
from musterroll.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from musterroll.llm.window_model import Hyperparameters
from tests.llm.corpus import DOCS_SCHEMA, run_corpus_sql, generate_random_text
from tests.support import to_multiset

LABELS_SCHEMA = "doc_id long, toxic int"
SMALL_MODEL_CONFIG = Hyperparameters(window=16, stride=12, steps=120)

# Synthetic insults: one stem with several suffixes.
INSULTS = [f"grumblok{suffix}" for suffix in ("", "s", "ish", "ery", "head")]


@pytest.fixture(scope="module")
def model(frame):
    rng = Random(0)
    toxic_texts = [
        f"{generate_random_text(rng, 20)} {rng.choice(INSULTS)} {generate_random_text(rng, 9)}"
        for _ in range(60)
    ]
    texts = toxic_texts + [
        generate_random_text(rng, rng.randint(1, 40)) for _ in range(200)
    ]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    edge_case_labels = [
        (0, 0),
        (1, 1),
        (100, None),
        (None, 1),
        (999, 1),
        (300, 1),
        (301, 0),
    ]
    docs_df = frame(
        DOCS_SCHEMA,
        *enumerate(texts),
        (300, None),
        (301, ""),
        (None, "no id"),
        (2, texts[2]),
    )
    return train_toxicity(
        docs_df,
        frame(LABELS_SCHEMA, *labels, *edge_case_labels),
        design=SMALL_MODEL_CONFIG,
    )


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    shapes = {name: value.shape for name, value in gru.init_weights(3, 2, rng).items()}
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(5, 2, 3))
    logit_grads = rng.normal(size=2)
    mask = np.arange(5)[:, None] < [5, 3]
    forward_pass = gru.forward(weights, inputs, mask, training=True)
    weight_grads, input_grads = gru.compute_gradients(
        weights, forward_pass, logit_grads
    )

    for values, grads in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            delta = (
                gru.forward(weights, inputs, mask).logits - forward_pass.logits
            ) @ logit_grads
            values[index] -= 1e-7
            assert delta / 1e-7 == pytest.approx(grads[index], abs=1e-4)


def test_detects_unseen_insult_variant_anywhere_in_long_text(model, docs_of):
    words = generate_random_text(Random(1), 20_003).split()
    positions = [0, 11, 12, 15, 16, 10_000, len(words)]
    texts = [
        " ".join([*words[:pos], "GRUMBLOKIEST!", *words[pos:]]) for pos in positions
    ]
    scores_df = score_toxicity(
        docs_of(*zip(positions, texts), (-1, " ".join(words))), model
    )
    assert to_multiset(scores_df.select("doc_id", "predicted")) == to_multiset(
        [(-1, 0), *((pos, 1) for pos in positions)]
    )


def test_handles_null_empty_and_duplicate_documents(model, docs_of):
    toxic_text = f"{generate_random_text(Random(2), 20)} {INSULTS[0]} you"
    docs_df = docs_of(
        (1, None),
        (2, ""),
        (3, " ?! "),
        (None, "hello"),
        (4, toxic_text),
        (4, toxic_text),
    )

    scores_df = score_toxicity(docs_df, model)

    assert to_multiset(scores_df.filter("score = 0").select("doc_id")) == to_multiset(
        [(1,), (2,), (3,)]
    )
    assert to_multiset(
        scores_df.filter("predicted = 1 AND score <= 1").select("doc_id")
    ) == {(4,): 2}
    assert to_multiset(drop_toxic(docs_df, model)) == to_multiset(
        docs_df.filter("doc_id IS DISTINCT FROM 4")
    )
    assert score_toxicity(docs_of(), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)]
)
def test_model_is_constant_with_fewer_than_two_classes(
    docs_of, frame, labels, predicted
):
    docs_df = docs_of((1, "some words"), (2, "others"))
    constant_model = train_toxicity(
        docs_df, frame(LABELS_SCHEMA, *labels), design=SMALL_MODEL_CONFIG
    )
    assert to_multiset(score_toxicity(docs_df, constant_model).select("predicted")) == {
        (predicted,): 2
    }


def test_toxicity_query_has_high_f1_on_holdout_set(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    labels = dict(run_corpus_sql(corpus_dir, "SELECT doc_id, toxic FROM labels"))

    rows = queries.toxicity_scores(spark, corpus_dir).collect()

    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    confusion_matrix = to_multiset(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    true_positives = confusion_matrix[1, 1]
    false_positives = confusion_matrix[0, 1]
    false_negatives = confusion_matrix[1, 0]
    assert (
        2 * true_positives / (2 * true_positives + false_positives + false_negatives)
        > 0.9
    )
