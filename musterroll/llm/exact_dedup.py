"""Exact deduplication of texts, ignoring whitespace, using composable polynomial fingerprints.

The fingerprint of the bytes b[0..n) is the sum of b[i] * BASE^i modulo each of two primes, together
with the length n. Since f(ab) = f(a) + BASE^len(a) * f(b), the chunks of a very large document can
be hashed by separate tasks and then combined. Fingerprints only identify candidate duplicates,
which are then verified chunk by chunk.
"""

from collections.abc import Sequence
from functools import cache, partial, reduce
from hashlib import sha256
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from musterroll.llm.steps import (
    ROW_KEY,
    SavedDataset,
    join_lookup,
    id_sort_key,
    save,
    save_result,
    variant,
    text_or_empty,
)
from musterroll.llm.tasks import map_arrow_columns, to_utf8
from musterroll.sources.scratch import ScratchFolder

BASE = 1_000_003
PRIMES = (2_147_483_647, 2_147_483_629)
CHUNK_BYTES = 1 << 16

_WHITE_SPACE = b" \t\n\v\f\r"
_HASH_SCHEMA = "hashes array<long>, shifts array<long>"


def exact_duplicates(
    docs: DataFrame, *, chunk_bytes: int = CHUNK_BYTES, primes: Sequence[int] = PRIMES
) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Returns, for every row of ``docs`` (doc_id, text): ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and the ``text_sha256`` of the normalised text. Each group keeps the row with the most
    code points in its original text, breaking ties by smallest id (nulls last).

    Null, empty and blank texts form one group. Duplicate rows each count towards ``group_size``,
    and exactly one row per group is ``kept``. ``primes`` must be below 2^31 and ``chunk_bytes``
    at most 2^24; neither affects the result.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if max(primes) >= 1 << 31 or not 0 < chunk_bytes <= 1 << 24:
        raise ValueError("primes must be below 2^31 and chunks at most 2^24 bytes long")
    texts = docs.select("doc_id", variant(), text_or_empty())
    with ScratchFolder(docs.sparkSession, "exact-dedup") as scratch:
        df = fingerprint_texts(texts, scratch, chunk_bytes, tuple(primes))
        duplicate_fingerprints = (
            df.groupBy("fingerprint").count().filter("count > 1").select("fingerprint")
        )
        candidates = join_lookup(
            df,
            save(duplicate_fingerprints, scratch),
            ["fingerprint"],
            "left_semi",
            spread=["row"],
        )
        candidate_keys = save(
            candidates.select(*ROW_KEY, "fingerprint").distinct(), scratch
        )

        normalised_texts = map_arrow_columns(
            join_lookup(texts, candidate_keys, ROW_KEY, "inner"),
            _remove_whitespace,
            ["text"],
            "bytes binary",
        )
        representatives = _verify_duplicates(
            save(_split_into_chunks(normalised_texts, chunk_bytes), scratch).rows,
            scratch,
        )

        df = join_lookup(df, representatives, ROW_KEY, spread=["row"])
        sort_key = struct((-col("n_chars")).alias("brevity"), *id_sort_key(), "row")
        groups = (
            df.dropna(subset="witness")
            .groupBy("witness")
            .agg(count("*").alias("members"), F.min(sort_key).alias("keeper"))
        )
        is_singleton = isnull("keeper")
        result = join_lookup(
            df, save(groups, scratch), ["witness"], spread=["row"]
        ).select(
            "doc_id",
            when(is_singleton, col("doc_id"))
            .otherwise(col("keeper.doc_id"))
            .alias("keep_id"),
            coalesce("members", lit(1)).alias("group_size"),
            (is_singleton | (col("row") == col("keeper.row"))).alias("kept"),
            lower(F.hex("sha256")).alias("text_sha256"),
        )
        return save_result(result, "exact-duplicates").rows


def fingerprint_texts(
    texts: DataFrame, scratch: ScratchFolder, chunk_bytes: int, primes: tuple[int, ...]
) -> DataFrame:
    """Replace ``text`` with a unique ``row`` id, ``n_chars``, ``sha256`` and ``fingerprint``.

    The first chunk of each text is hashed without a shuffle. Any remaining chunks are
    repartitioned across the cluster.
    """
    heads = map_arrow_columns(
        texts.withColumn("n_chars", length("text")),
        partial(_hash_first_chunks, chunk_bytes, primes),
        ["text"],
        f"sha256 binary, n_bytes long, bytes binary, {_HASH_SCHEMA}",
    )
    heads = save(heads.withColumn("row", monotonically_increasing_id()), scratch).rows

    tails = heads.filter(col("n_bytes") > chunk_bytes).select("row", "bytes")
    chunks = _split_into_chunks(tails, chunk_bytes)
    repartitioned = chunks.repartition("row", "chunk_no")
    chunk_hashes = map_arrow_columns(
        repartitioned,
        partial(_hash_chunks, chunk_bytes, primes),
        ["chunk"],
        _HASH_SCHEMA,
    )
    ordered_hashes = sort_array(collect_list(struct("chunk_no", "hashes", "shifts")))
    tail_hashes = save(
        chunk_hashes.groupBy("row").agg(ordered_hashes.alias("tail")), scratch
    )

    head_hash = struct("hashes", "shifts")
    combined_hash = coalesce(
        aggregate("tail", head_hash, partial(_combine_hashes, primes)), head_hash
    )
    return (
        join_lookup(heads, tail_hashes, ["row"])
        .withColumn(
            "fingerprint", array_append(combined_hash["hashes"], col("n_bytes"))
        )
        .drop("n_bytes", "bytes", "hashes", "shifts", "tail")
    )


def _combine_hashes(primes: Sequence[int], left: Column, right: Column) -> Column:
    """Combine the hashes of two adjacent segments. ``shifts`` holds BASE^length modulo each prime."""
    hashes, shifts = [], []
    for i, prime in enumerate(primes):
        shift = left["shifts"][i]
        hashes.append((left["hashes"][i] + shift * right["hashes"][i]) % prime)
        shifts.append(shift * right["shifts"][i] % prime)
    return struct(array(*hashes).alias("hashes"), array(*shifts).alias("shifts"))


def _split_into_chunks(df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``bytes`` into one row per ``chunk``. An empty value yields one empty chunk."""
    starts = sequence(lit(1), greatest(octet_length("bytes"), lit(1)), lit(chunk_bytes))
    return (
        df.select("*", posexplode(starts).alias("chunk_no", "start"))
        .withColumn("chunk", substring("bytes", col("start"), chunk_bytes))
        .drop("bytes", "start")
    )


def _verify_duplicates(chunks: DataFrame, scratch: ScratchFolder) -> SavedDataset:
    """Map each text to the key of a representative (``witness``) that matches it in every chunk.

    Texts that share a fingerprint are compared with the one that has the smallest key. Mismatches
    only occur on a hash collision, and are compared among themselves in the next iteration.
    """
    join_keys = ["fingerprint", "chunk_no"]
    verified_dfs = []
    while True:
        reference = F.min(struct(struct(*ROW_KEY).alias("key"), "chunk")).alias("first")
        reference_chunks = save(chunks.groupBy(*join_keys).agg(reference), scratch)
        comparisons = (
            join_lookup(chunks, reference_chunks, join_keys, spread=ROW_KEY)
            .groupBy(*ROW_KEY, col("first.key").alias("witness"))
            .agg(bool_and(col("chunk") == col("first.chunk")).alias("equal"))
        )
        comparisons, metrics = scratch.save_measured(
            comparisons, unequal=count_if(~col("equal"))
        )
        verified_dfs.append(comparisons.filter("equal").drop("equal"))
        if not metrics["unequal"]:
            return save(reduce(DataFrame.unionByName, verified_dfs), scratch)
        unmatched_keys = save(comparisons.filter("NOT equal").select(*ROW_KEY), scratch)
        chunks = save(
            join_lookup(chunks, unmatched_keys, ROW_KEY, "left_semi"), scratch
        ).rows


def _remove_whitespace(texts: pa.Array) -> tuple[list[bytes]]:
    return ([text.translate(None, _WHITE_SPACE) for text in to_utf8(texts)],)


def _hash_first_chunks(
    chunk_bytes: int, primes: tuple[int, ...], texts: pa.Array
) -> tuple[list, ...]:
    (contents,) = _remove_whitespace(texts)
    return (
        [sha256(content).digest() for content in contents],
        [len(content) for content in contents],
        [content[chunk_bytes:] for content in contents],
        *_polynomial_hashes(
            [content[:chunk_bytes] for content in contents], chunk_bytes, primes
        ),
    )


def _hash_chunks(
    chunk_bytes: int, primes: tuple[int, ...], chunks: pa.Array
) -> tuple[list, list]:
    return _polynomial_hashes(chunks.to_pylist(), chunk_bytes, primes)


def _polynomial_hashes(
    chunks: list[bytes], max_length: int, primes: tuple[int, ...]
) -> tuple[list, list]:
    powers = _modular_powers(max_length, primes)
    sums = np.array(
        [powers[:, : len(chunk)] @ np.frombuffer(chunk, np.uint8) for chunk in chunks]
    )
    return (sums % primes).tolist(), powers[
        :, [len(chunk) for chunk in chunks]
    ].T.tolist()


@cache
def _modular_powers(max_exponent: int, primes: tuple[int, ...]) -> np.ndarray:
    def compute_powers(prime: int) -> list[int]:
        return list(
            accumulate(
                repeat(BASE, max_exponent), lambda acc, x: acc * x % prime, initial=1
            )
        )

    return np.array([compute_powers(prime) for prime in primes], np.int64)
