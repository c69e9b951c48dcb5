"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All but the last preserve the columns of ``docs``. Null and empty texts pass the first two stages,
form one near-duplicate group, and add nothing to the mix. Identical rows are deduplicated. Other
columns pass through unchanged, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from musterroll.llm.line_dedup import drop_repeated_lines
from musterroll.llm.queries import read_table, standard_mix, train_toxicity_model
from musterroll.llm.sentence_pieces import encode_pieces
from musterroll.llm.simhash import drop_near_duplicates
from musterroll.llm.steps import save, save_result
from musterroll.llm.toxicity import drop_toxic
from musterroll.sources.scratch import ScratchFolder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and drop documents with no lines left."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target; repeated documents keep their ids."""
    return standard_mix(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document in the mix as piece ids, along with its n-best segmentations."""
    return encode_pieces(docs, n_best=4)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with ScratchFolder(spark, "corpus-pipeline") as scratch:
        for _, stage in intermediate_stages:
            docs = save(stage(spark, docs, sf_dir), scratch).rows
        return save_result(final_stage(spark, docs, sf_dir), "encoded-corpus").rows
