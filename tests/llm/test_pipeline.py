from random import Random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from musterroll.llm.sentence_pieces import decode_pieces
from tests.llm.corpus import generate_random_text, with_clashing_columns
from tests.support import to_multiset


@pytest.fixture
def run_on(spark, frame, tmp_path):
    def run(docs, labels):
        docs_df = frame("doc_id long, text string, source string", *docs)
        docs_df = with_clashing_columns(docs_df).withColumn("n_chars", length("text"))
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        frame("doc_id long, toxic int", *labels).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        return corpus_pipeline.run(spark, str(tmp_path))

    return run


def test_pipeline_applies_all_stages(run_on):
    rng = Random(0)
    footer = generate_random_text(rng, 12)
    clean = {doc_id: generate_random_text(rng, 200) for doc_id in range(60)}
    # "grumblok" is a made-up toxic term for this test.
    toxic = {
        n: f"{generate_random_text(rng, 9)} grumblok {generate_random_text(rng, 190)}"
        for n in range(60, 100)
    }
    docs = [
        (doc_id, f"{text}\n{footer}", None) for doc_id, text in (clean | toxic).items()
    ]
    whitespace_variant = clean[1].replace(" ", "\t")
    docs += [
        docs[5],
        (100, whitespace_variant, None),
        (101, None, None),
        (102, "", "x"),
        (None, " ", None),
    ]

    encoded = run_on(docs, [(doc_id, int(doc_id in toxic)) for doc_id in range(100)])

    doc_counts = to_multiset(decode_pieces(encoded).select("doc_id", "text"))
    full_docs = {*clean.items(), (0, f"{clean[0]}\n{footer}")} - {(0, clean[0])}
    assert full_docs <= doc_counts.keys() and len(doc_counts.keys() - full_docs) <= 1
    assert max(doc_counts.values()) == 2
    assert sum(len(text.split()) for _, text in doc_counts.elements()) == 1.5 * (
        60 * 200 + 12
    )


def test_empty_corpus_returns_no_rows(run_on):
    assert run_on([], []).isEmpty()
