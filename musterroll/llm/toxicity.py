"""Learn from labelled documents what is toxic, and score every window of every document."""

import pickle
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from musterroll.llm.steps import nest_docs, text_or_empty
from musterroll.llm.tasks import map_arrow_columns, ship_library
from musterroll.llm.window_model import Hyperparameters, WindowModel
from musterroll.operators.joins import found_in
from musterroll.sources.scratch import ScratchFolder

THRESHOLD = 0.3


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    examples_per_label: int = 3000,
    bytes_per_label: int = 12 << 20,
    design: Hyperparameters = Hyperparameters(),
) -> WindowModel:
    """Fit a model to the texts of ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    It learns from a sample, drawn by a hash of the id, of at most ``examples_per_label`` whole
    texts and ``bytes_per_label`` bytes for each of the two labels. One task does the fitting.

    Labels that are null, have no id or have no document are ignored. An id with both labels counts
    as toxic, and repeated rows count once. Without examples of both labels the model is constant.
    """
    labels = labels.filter(col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
    labels = found_in(
        labels.agg(F.max("toxic").cast("int").alias("toxic")), docs, ["doc_id"]
    )
    lot = xxhash64("doc_id")
    with ScratchFolder(docs.sparkSession, "toxicity") as scratch:
        labels, known = scratch.save_measured(
            labels, total=count("*"), toxic=F.sum("toxic")
        )
        clean, toxic = (
            labels.filter(col("toxic") == label).orderBy(lot).limit(examples_per_label)
            for label in (0, 1)
        )
        texts = docs.select("doc_id", text_or_empty())
        texts = texts.filter(octet_length("text") <= bytes_per_label)
        drawn = texts.join(broadcast(scratch.save(clean.union(toxic))), "doc_id")
        so_far = F.sum(octet_length("text")).over(
            Window.partitionBy("toxic").orderBy(lot)
        )
        sample = (
            drawn.groupBy("doc_id", "toxic")
            .agg(F.max("text").alias("text"))
            .withColumn("bytes", so_far)
            .filter(col("bytes") <= bytes_per_label)
        )
        odds = _log_odds(known["toxic"] or 0, known["total"])
        ship_library(docs.sparkSession)

        def fit(drawn: pa.Table) -> pa.Table:
            drawn = drawn.sort_by("doc_id")
            marks = drawn["toxic"].to_numpy()
            shift = odds - _log_odds(marks.sum(), len(marks))
            model = WindowModel.fit(
                drawn["text"].combine_chunks(), marks, design, shift
            )
            return pa.table({"model": [pickle.dumps(model)]})

        if fitted := sample.groupBy().applyInArrow(fit, "model binary").collect():
            return pickle.loads(fitted[0].model)
    return WindowModel.fit(pa.array([], pa.string()), np.array([], int), design)


def score_toxicity(
    docs: DataFrame, model: WindowModel, threshold: float = THRESHOLD
) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, the ``score`` of its worst window, and ``predicted``.

    The score lies between 0 and 1 and depends on the text alone, so repeated rows agree. A text
    without words, such as a null or empty one, scores 0. A score at ``threshold`` predicts 1.
    Texts of any length are read whole, other columns are ignored, and an empty table gives no rows.
    """
    scored = _add_scores(docs.select("doc_id", text_or_empty()), model)
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: WindowModel, threshold: float = THRESHOLD
) -> DataFrame:
    """The rows that score below ``threshold``, with all their columns."""
    rows = nest_docs(docs).select("doc", coalesce("doc.text", lit("")).alias("text"))
    return _add_scores(rows, model).filter(col("score") < threshold).select("doc.*")


def _add_scores(rows: DataFrame, model: WindowModel) -> DataFrame:
    valid = rows.withColumn("text", make_valid_utf8("text"))
    return map_arrow_columns(
        valid, lambda texts: [model.scores(texts)], ["text"], "score double"
    )


def _log_odds(hits: int, rows: int) -> float:
    return log((hits + 1) / (rows - hits + 1))
