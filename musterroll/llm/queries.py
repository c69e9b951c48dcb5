"""Queries that run the corpus operators with production parameters on Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from musterroll.llm.embedding_dedup import embedding_duplicates
from musterroll.llm.exact_dedup import exact_duplicates
from musterroll.llm.line_dedup import dedup_lines
from musterroll.llm.mixing import Mix, cyclic_weights, plan_mix
from musterroll.llm.sentence_pieces import encode_pieces
from musterroll.llm.simhash import near_duplicates
from musterroll.llm.site_style import extract_main_text
from musterroll.llm.toxicity import score_toxicity, train_toxicity
from musterroll.llm.window_model import WindowModel

SOURCE_WEIGHTS = (3, 1, 2)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``corpus_dir``."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def embedding_near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9, and mark the one to keep."""
    return embedding_duplicates(
        read_table(spark, corpus_dir, "embeddings"), threshold=0.9
    )


EMBEDDING_COMPONENTS_SQL = """
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE list_count(embedding) = len(embedding)
            AND list_bool_and(list_transform(embedding, lambda x: isfinite(x)))
            AND list_bool_or(list_transform(embedding, lambda x: x <> 0))),
    links AS MATERIALIZED (
        SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
        WHERE list_cosine_similarity(a.vector, b.vector) >= 0.9),
    reach(vec_id, other) AS (
        SELECT vec_id, vec_id FROM embeddings
        UNION SELECT reach.vec_id, links.other FROM reach JOIN links ON links.vec_id = reach.other)
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
        min(other) AS component_id, vec_id = min(other) AS kept
    FROM reach GROUP BY vec_id"""


def held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to measure accuracy."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(docs: DataFrame, corpus_dir: str) -> WindowModel:
    """Train a toxicity model on the corpus labels, excluding the holdout set."""
    labels = read_table(docs.sparkSession, corpus_dir, "labels")
    return train_toxicity(docs, labels.filter(~held_out()))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those in the holdout set."""
    docs = read_table(spark, corpus_dir, "documents")
    scores = score_toxicity(docs, train_toxicity_model(docs, corpus_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def standard_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 1.5x the corpus size by `SOURCE_WEIGHTS`, using each word at most twice."""
    return plan_mix(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), volume=1.5, max_repeats=2
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return standard_mix(read_table(spark, corpus_dir, "documents")).usage()


def page_main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_table(spark, corpus_dir, "pages"))


def simhash_near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are within a Hamming distance of three."""
    docs = read_table(spark, corpus_dir, "documents")
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups = near_duplicates(docs, shingle_words=3, max_distance=3)
    return groups.select("doc_id", hex_fingerprint, "component_id")


def exact_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and mark the one to keep."""
    return exact_duplicates(read_table(spark, corpus_dir, "documents"))


EXACT_DUPLICATE_GROUPS_SQL = r"""
    SELECT doc_id, first_value(doc_id) OVER (equal ORDER BY length(text) DESC, doc_id) AS keep_id,
        count(*) OVER equal AS group_size, doc_id = keep_id AS kept, sha256(stripped) AS text_sha256
    FROM (
        SELECT *, regexp_replace(text, '[\x20\x09-\x0D]', '', 'g') AS stripped
        FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents))
    WINDOW equal AS (PARTITION BY stripped)"""


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus."""
    return dedup_lines(read_table(spark, corpus_dir, "documents"))


def piece_encodings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's four best segmentations, and check that the best round-trips."""
    return encode_pieces(read_table(spark, corpus_dir, "documents"), n_best=4)
