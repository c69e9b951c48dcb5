"""Synthetic text generation and single-machine reference implementations for operator tests."""

import string
from collections.abc import Callable, Sequence
from itertools import combinations
from random import Random

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCS_SCHEMA = "doc_id long, text string"

# Names that the operators use for their output and intermediate columns.
CLASHING_COLUMNS = """
    row doc variant id root node score size kept fingerprint digest line lines key words ids edits
    count_tree layout host blocks license directory weight block start component_id _salt
""".split()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def generate_random_text(rng: Random, num_words: int) -> str:
    """Generate words of random letters, so that any two texts have almost no overlap."""
    letters = string.ascii_lowercase + "éß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def find_connected_components[T](
    items: Sequence[T], has_edge: Callable[[T, T], bool]
) -> list[int]:
    """Label each item with the lowest index in its connected component by comparing all pairs."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        min_label, max_label = sorted((labels[i], labels[j]))
        if min_label != max_label and has_edge(items[i], items[j]):
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def run_corpus_sql(corpus_path: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB against the corpus at ``corpus_path`` and return the rows."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings", "labels", "pages"):
            connection.sql(
                f"CREATE VIEW {table_name} AS FROM '{corpus_path}/{table_name}.parquet'"
            )
        return connection.sql(sql).fetchall()
