"""Detect each file's licence from its own text or the nearest licence file up the directory tree."""

import re
from collections import Counter
from collections.abc import Sequence
from math import hypot, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from musterroll.llm.license_templates import LICENSE_KEYWORDS, RESERVED, TEMPLATES
from musterroll.llm.steps import SavedDataset, join_lookup, save, save_result
from musterroll.sources.literals import create_dataframe
from musterroll.sources.scratch import ScratchFolder

THRESHOLD = 0.75

_TERM = r"[a-z]+|[0-9]+(?:\.[0-9]+)?"
_LICENSE_FILE = r"(?i)^(?:un)?(?:licen[cs]e|copying|copyright)(?:[-_.].*)?$"
_COMMENT_MARK = r"[ \t]*+(?:[#*;%]|/[/*]|--)"
# Delimiters for lines, sentences, paragraphs (including inside comments) and comment blocks.
_PASSAGE_DELIMITERS = (
    r"\n",
    r"[.!?]\s",
    r"\n[ \t\r#*;%/-]*+\n",
    rf"\n(?!{_COMMENT_MARK})[^\n]*+",
)
_WEIGHTS_SCHEMA = (
    "template int, license string, norm double, term string, weight double"
)


def scan_licenses(
    files: DataFrame,
    *,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Match licence statements in ``files`` (doc_id, path, text) to (licence, text) ``templates``.

    A statement is any line, sentence, paragraph or comment block that contains one of the
    ``keywords``. For a licence file, such as LICENSE or COPYING.md, the full text is also
    considered. Each statement is assigned the licence of the template with the highest TF-IDF
    cosine similarity, provided it is at least ``threshold``. If a file has several matches, licence
    grants rank above "all rights reserved", then by greatest template overlap, then by name.

    Returns for every row: ``doc_id``, ``path``, ``license``, ``cosine``, ``origin`` ('own',
    'inherited' or 'none'), ``license_path`` (the file that declares the licence) and ``stated``
    (all licences declared in the file itself). A file that declares none inherits from the nearest
    licence file in its own or an ancestor directory. If no template matches that licence file, the
    inherited licence is null.

    Null and empty texts declare no licence. Rows with a null path are excluded from inheritance.
    Duplicate rows get the same result.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    is_license_file = coalesce(
        try_element_at(path_parts, lit(-1)).rlike(_LICENSE_FILE), lit(False)
    )
    directory = F.slice(path_parts, 1, greatest(array_size(path_parts) - 1, lit(0)))
    df = files.select(
        "doc_id",
        "path",
        directory.alias("directory"),
        is_license_file.alias("governs"),
        _extract_statements(is_license_file, keywords).alias("statements"),
        monotonically_increasing_id().alias("row"),
    )
    with ScratchFolder(files.sparkSession, "licenses") as scratch:
        df = save(df, scratch).rows
        statements = df.select("row", explode("statements").alias("statement"))
        statements = statements.withColumn("digest", xxhash64("statement"))
        unique_statements = statements.drop("row").dropDuplicates(["digest"])
        matches = save(
            _match_templates(unique_statements, templates, threshold), scratch
        )

        sort_key = struct(
            (col("license") == RESERVED).alias("reserves"), "lack", "license"
        )
        declared_licenses = (
            join_lookup(
                statements.drop("statement"),
                matches,
                ["digest"],
                "inner",
                spread=["row"],
            )
            .groupBy("row")
            .agg(
                F.min(struct(sort_key.alias("rank"), "license", "cosine")).alias("own"),
                sort_array(collect_set("license")).alias("stated"),
            )
        )
        df = join_lookup(
            df.drop("statements"), save(declared_licenses, scratch), ["row"]
        )
        df = join_lookup(
            df, _resolve_inherited_licenses(df, scratch), ["directory"], spread=["row"]
        )

        has_own_license = isnotnull("own") | col("governs")
        resolved = when(has_own_license, struct("own", "path")).otherwise(
            col("inherited")
        )
        origin = (
            when(has_own_license, "own")
            .when(isnotnull("inherited"), "inherited")
            .otherwise("none")
        )
        result = df.select(
            "doc_id",
            "path",
            resolved["own"]["license"].alias("license"),
            resolved["own"]["cosine"].alias("cosine"),
            origin.alias("origin"),
            resolved["path"].alias("license_path"),
            coalesce("stated", array()).alias("stated"),
        )
        return save_result(result, "licensed-files").rows


def _resolve_inherited_licenses(df: DataFrame, scratch: ScratchFolder) -> SavedDataset:
    """Map each ``directory`` covered by a licence file to the nearest such file (``inherited``)."""
    sort_key = struct(isnull("own").alias("unknown"), "own", "path")
    license_files = df.filter("governs").groupBy(col("directory").alias("ancestor"))
    license_files = save(license_files.agg(F.min(sort_key).alias("file")), scratch)
    ancestors = (
        df.select("directory")
        .dropna()
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), array_size("directory"))))
        .withColumn("ancestor", F.slice("directory", 1, col("depth")))
    )
    nearest = max_by(struct("file.own", "file.path"), "depth").alias("inherited")
    candidates = join_lookup(
        ancestors, license_files, ["ancestor"], "inner", spread=["directory"]
    )
    return save(candidates.groupBy("directory").agg(nearest), scratch)


def _extract_statements(is_license_file: Column, keywords: Sequence[str]) -> Column:
    pattern = "(?i)(?:" + "|".join(map(re.escape, keywords)) + ")"
    full_text = array(when(is_license_file, col("text")))
    passages = concat(
        full_text, *(split("text", delimiter) for delimiter in _PASSAGE_DELIMITERS)
    )
    statements = array_distinct(
        F.filter(passages, lambda passage: passage.rlike(pattern))
    )
    return when(col("text").rlike(pattern), statements)


def _match_templates(
    statements: DataFrame, templates: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    """Find the best template for each statement, computing sparse dot products by joining on term.

    The templates are a parameter rather than input data, so the broadcast size is bounded.
    Out-of-vocabulary terms get the maximum IDF. ``lack`` is the negated overlap between a statement
    and its template, measured as cosine similarity times the template's norm.
    """
    weights_df, idf_df, max_idf = _build_template_vectors(
        statements.sparkSession, templates
    )
    terms = explode(regexp_extract_all(lower("statement"), lit(_TERM), 0)).alias("term")
    tf_idf = (1 + F.log("count")) * coalesce("rarity", lit(max_idf))
    vectors = (
        statements.select("digest", terms)
        .groupBy("digest", "term")
        .count()
        .join(broadcast(idf_df), "term", "left")
        .select("digest", "term", tf_idf.alias("value"))
    )
    statement_norms = vectors.groupBy("digest").agg(
        sqrt(F.sum(F.pow("value", 2))).alias("length")
    )
    cosine = F.round(col("product") / (col("length") * col("norm")), 9)
    neg_overlap = -col("cosine") * col("norm")
    sort_key = struct(
        (-col("cosine")).alias("rank"), "license", neg_overlap.alias("lack"), "cosine"
    )
    return (
        vectors.join(broadcast(weights_df), "term")
        .groupBy("digest", "template", "license", "norm")
        .agg(F.sum(col("value") * col("weight")).alias("product"))
        .join(statement_norms, "digest")
        .withColumn("cosine", cosine)
        .filter(col("cosine") >= threshold)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("best"))
        .select("digest", "best.license", "best.lack", "best.cosine")
    )


def _build_template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> tuple[DataFrame, DataFrame, float]:
    """Return the templates' TF-IDF weights, the IDF of each term and the IDF for unseen terms.

    Document frequency counts distinct licences rather than individual templates.
    """
    term_counts = [Counter(re.findall(_TERM, text.lower())) for _, text in templates]
    names = [name for name, _ in templates]
    term_license_pairs = {
        (term, name) for name, terms in zip(names, term_counts) for term in terms
    }
    doc_freqs = Counter(term for term, _ in term_license_pairs)
    max_idf = 1 + log(1 + len(set(names)))
    idf = {term: max_idf - log(1 + doc_freq) for term, doc_freq in doc_freqs.items()}

    weights = []
    for template_id, (name, terms) in enumerate(zip(names, term_counts)):
        vector = {term: (1 + log(count)) * idf[term] for term, count in terms.items()}
        norm = hypot(*vector.values())
        weights += [
            (template_id, name, norm, term, weight) for term, weight in vector.items()
        ]
    return (
        create_dataframe(spark, StructType.fromDDL(_WEIGHTS_SCHEMA), *weights),
        create_dataframe(
            spark, StructType.fromDDL("term string, rarity double"), *idf.items()
        ),
        max_idf,
    )
