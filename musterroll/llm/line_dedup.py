"""Remove near-duplicate lines across a corpus using only DataFrame operations.

Each distinct line gets a MinHash signature over its character shingles. Lines that match on a whole
band share an LSH bucket. Candidate pairs from a bucket become edges if their exact Jaccard
similarity meets the threshold, and union-find groups the edges into connected components.

To avoid an all-pairs comparison, each line is first compared only with its most central candidate,
which resolves a cluster of near-duplicates in linear time. After that, only pairs in different
components matter, and an exact bound prunes most of those before they are materialized.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce
from operator import add
from random import Random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    array_union,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    collect_list,
    collect_set,
    count,
    encode,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    ltrim,
    max_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from musterroll.llm.steps import (
    ROW_KEY,
    SavedDataset,
    join_lookup,
    nest_docs,
    save,
    save_result,
    variant,
    with_text,
)
from musterroll.llm.union_find import find_roots, replace_with_roots
from musterroll.operators.reuse import enable_shuffle_reuse
from musterroll.sources.scratch import ScratchFolder

_WHITE_SPACE = " \t\n\v\f\r"
_PARITY = [f"parity_{word}" for word in range(32)]
_FOLDS = {f"fold_{word}": " ^ ".join(_PARITY[word::4]) for word in range(4)}
_DENSIFICATION_PROBES = 8
# Must be a power of two so bitwise OR can add a shingle's offset without the costly ANSI overflow check.
_SHINGLES_PER_ROW = 4
_SAMPLE_STEP = 64
_HOT_BUCKET_LINES = 256
_SIEVE_WORDS = 1 << 20
_IDS_PER_WORD = 8
_MOST_IDS_PER_WORD = 24


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Lines with similarity s share a bucket with probability 1 - (1 - s^band_rows)^bands. With the
    defaults that is 99.5% at the threshold and 99.998% at 0.9. A bucket with more than ``part_rows``
    unresolved lines is split across tasks.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 10
    band_rows: int = 4
    part_rows: int = 2048


def dedup_lines(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the first line of each near-duplicate cluster, by ``doc_id`` and line number.

    Returns, for every row of ``docs`` (doc_id, text): ``doc_id``, the deduplicated ``text``, the
    original ``n_lines``, and the zero-based ``removed_lines``. Lines are split on line feeds, and
    identical lines and shingles are identified by a 64-bit hash.

    Blank lines are always kept, and a line shorter than a shingle matches only exact duplicates.
    Null text counts as one blank line. Null ids sort last. Rows with the same id and text are
    treated as one document, and each receives the same result.
    Text is never truncated, other columns are ignored, and empty input returns no rows.
    """
    return _rewrite_docs(docs, config).select(
        "doc_id", "text", "n_lines", "removed_lines"
    )


def drop_repeated_lines(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``docs`` with text deduplicated as in `dedup_lines`, dropping documents that become blank."""
    is_unchanged = array_size("removed_lines") == 0
    doc = when(is_unchanged, F.col("doc")).otherwise(with_text(docs, F.col("text")))
    rows = _rewrite_docs(docs, config).select(
        doc.alias("doc"), is_unchanged.alias("untouched")
    )
    # If pushed down any further, the filter would re-split each text once per line.
    return (
        enable_shuffle_reuse(rows)
        .filter(F.col("untouched") | _has_content("doc.text"))
        .select("doc.*")
    )


def _rewrite_docs(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    with ScratchFolder(docs.sparkSession, "line-dedup", dictionaries=False) as scratch:
        removals = save_result(
            _find_lines_to_remove(docs, config, scratch), "removed-lines"
        )
    retained_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), "removed_lines"
    )
    deduped_text = array_join(
        transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
    )
    return (
        join_lookup(nest_docs(docs), removals, ROW_KEY)
        .withColumn("lines", split(coalesce("doc.text", lit("")), "\n"))
        .withColumn("removed_lines", coalesce("removed_lines", array()))
        .withColumns(
            {"text": deduped_text, "n_lines": array_size("lines").cast("long")}
        )
    )


def _has_content(name: str) -> Column:
    return ltrim(name, lit(_WHITE_SPACE)) != ""


def _find_lines_to_remove(
    docs: DataFrame, config: SimilarityConfig, scratch: ScratchFolder
) -> DataFrame:
    lines = (
        docs.select("doc_id", variant(), "text")
        .select(*ROW_KEY, posexplode(split("text", "\n")).alias("line_no", "line"))
        .filter(_has_content("line"))
        .withColumn("id", xxhash64("line"))
    )
    distinct_lines = lines.groupBy("id").agg(
        first("line").alias("line"), count("*").alias("copies")
    )
    line_buckets = save(_compute_lsh_buckets(distinct_lines, config), scratch).rows
    candidates = save(
        _find_candidate_lines(
            line_buckets, _find_shared_buckets(line_buckets, scratch)
        ),
        scratch,
    )
    occurrences = save(_places(lines, candidates), scratch).rows

    # The field order of `position` determines sort precedence.
    position = struct(isnull("doc_id").alias("no_id"), *ROW_KEY, "line_no")
    first_seen = occurrences.groupBy("id").agg(
        F.min(position).alias("place"), first("line").alias("line")
    )
    first_seen = save(first_seen, scratch)
    texts = replace(
        first_seen, rows=first_seen.rows.select("id", "line").filter("line IS NOT NULL")
    )
    lsh_candidates = replace(candidates, rows=candidates.rows.filter("centrality > 0"))

    central_pairs = save(
        _pair_with_central_lines(lsh_candidates.rows, scratch), scratch
    )
    roots = find_roots(_verify_pairs(central_pairs.rows, texts, config), scratch)
    members = save(
        _find_unresolved_buckets(lsh_candidates.rows, roots, central_pairs, scratch),
        scratch,
    )
    unresolved_pairs = _find_unresolved_pairs(
        members, lsh_candidates, texts, config, scratch
    )
    edges = _verify_pairs(save(unresolved_pairs, scratch).rows, texts, config)
    roots = find_roots(edges, scratch, roots)

    components = replace_with_roots(first_seen.rows.drop("line"), roots, "id").groupBy(
        "id"
    )
    retained = components.agg(F.min("place").alias("place")).select("place.*")
    removed_lines = array_except(collect_set("line_no"), collect_set("stays"))
    return (
        occurrences.unionByName(
            retained.withColumnRenamed("line_no", "stays"), allowMissingColumns=True
        )
        .groupBy(*ROW_KEY)
        .agg(sort_array(removed_lines).alias("removed_lines"))
        .filter(array_size("removed_lines") > 0)
    )


def _compute_lsh_buckets(
    distinct_lines: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute each line's LSH bucket for every band.

    Uses one-permutation hashing (Li et al. 2012): each shingle hashes to one bin, which keeps its
    minimum. Empty bins are densified by probing other bins in a fixed order (Shrivastava 2017).
    """
    rng, band_rows = Random(0), config.band_rows
    bin_cols = [f"bin_{i}" for i in range(config.bands * band_rows)]
    fallback = _without_codegen_fusion(F.col("least"))
    signature = [
        coalesce(col, *rng.choices(bin_cols, k=_DENSIFICATION_PROBES), fallback)
        for col in bin_cols
    ]
    buckets = {
        f"band_{band}": xxhash64(
            lit(band), *signature[band * band_rows : (band + 1) * band_rows]
        )
        for band in range(config.bands)
    }
    return (
        _compute_min_hashes(distinct_lines, bin_cols, config)
        .withColumn("least", _without_codegen_fusion(least(*bin_cols, lit(None))))
        .withColumns(buckets)
        .select("id", "copies", *buckets)
    )


def _without_codegen_fusion(value: Column) -> Column:
    """Wrap a non-null value in a no-op that excludes its projection from whole-stage codegen.

    Spark then splits the projection into small methods. Fused into one method, the null checks on
    dozens of columns are too large for the JVM to optimize.
    """
    return array_compact(array(value))[0]


def _compute_min_hashes(
    distinct_lines: DataFrame, bin_cols: list[str], config: SimilarityConfig
) -> DataFrame:
    """Return the leading bits of the minimum hash per line and bin, or null for an empty bin.

    Shingles are batched several per row to amortize the cost of looking up their line and bins. A
    shingle's key is its bin index followed by the leading bits. XORing a bin's index out of the
    keys makes the keys in that bin smaller than all others.
    """
    hash_bits = 63 - len(bin_cols).bit_length()
    # Slicing by UTF-16 code unit, unlike by character, does not scan the line from its start.
    shingle_bytes = 2 * config.shingle_chars
    starts = sequence(lit(1), "last_start", lit(2 * _SHINGLES_PER_ROW))
    hashes, keys = {}, {}
    for i in range(_SHINGLES_PER_ROW):
        start = f"least(start | {2 * i}, last_start)"
        hashes[f"hash_{i}"] = expr(
            f"xxhash64(substring(units, {start}, {shingle_bytes}))"
        )
        bin_index = f"coalesce(shiftrightunsigned(hash_{i}, 1) % {len(bin_cols)}, 0)"
        leading_bits = (
            f"shiftrightunsigned(hash_{i}, {64 - hash_bits}) ^ {1 << hash_bits - 1}L"
        )
        keys[f"key_{i}"] = expr(
            f"shiftleft({bin_index}, {hash_bits}) | ({leading_bits})"
        )
    bin_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key}, {hash_bits})))" for key in keys
    )

    def build_min_hash_agg(bin_index: int) -> Column:
        xored_keys = ", ".join(f"{key} ^ {bin_index << hash_bits}L" for key in keys)
        min_hash = f"min(least({xored_keys})) FILTER (WHERE touched & shiftleft(1L, {bin_index}) != 0)"
        # Bins 64 apart share a bit of `touched`, so an empty bin may pick up another bin's key.
        if len(bin_cols) > 64:
            min_hash = f"if({min_hash} < {1 << hash_bits}L, {min_hash}, NULL)"
        return expr(f"{min_hash} AS {bin_cols[bin_index]}")

    copies = expr("max(copies) FILTER (WHERE start = 1) AS copies")
    # Make the column non-nullable to avoid a null check per shingle.
    code_units = coalesce(encode("line", "UTF-16BE"), lit(b""))
    return (
        distinct_lines.select("id", "copies", code_units.alias("units"))
        .withColumn(
            "last_start", greatest(octet_length("units") - shingle_bytes + 1, lit(1))
        )
        .withColumn("start", explode(starts))
        .withColumns(hashes)
        .withColumns(keys)
        .withColumn("touched", expr(bin_mask))
        .groupBy("id")
        .agg(copies, *map(build_min_hash_agg, range(len(bin_cols))))
    )


def _find_shared_buckets(line_buckets: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return every ``id`` in each shared ``bucket``, with the approximate bucket size as ``lines``.

    Hot buckets are detected from a sample of the lines. They are known to be shared, so their
    entries are salted across tasks to avoid skew. All other buckets are co-located and counted.
    """
    band_cols = line_buckets.drop("id", "copies").columns
    entries = line_buckets.unpivot("id", band_cols, "band", "bucket").drop("band")
    sampled_buckets = entries.filter(F.col("id") % _SAMPLE_STEP == 0).groupBy("bucket")
    hot_buckets = sampled_buckets.agg((count("*") * _SAMPLE_STEP).alias("crowd"))
    hot_buckets = save(hot_buckets.filter(F.col("crowd") >= _HOT_BUCKET_LINES), scratch)
    partition_key = when(isnull("crowd"), F.col("bucket")).otherwise(
        xxhash64("bucket", "id")
    )
    bucket_size = coalesce("crowd", count("*").over(Window.partitionBy(partition_key)))
    counted = join_lookup(entries, hot_buckets, ["bucket"]).select(
        "id", "bucket", bucket_size.alias("lines")
    )
    return counted.filter("lines > 1")


def _find_candidate_lines(
    line_buckets: DataFrame, shared_buckets: DataFrame
) -> DataFrame:
    """Return each ``id`` that has exact duplicates or shares an LSH bucket.

    ``buckets`` lists its shared buckets, and ``centrality`` is their total size.
    """
    exact_duplicates = line_buckets.filter("copies > 1").select(
        "id", lit(0).alias("lines")
    )
    # A line's few rows come from different tasks, so map-side aggregation would gain little.
    return (
        shared_buckets.unionByName(exact_duplicates, allowMissingColumns=True)
        .repartition("id")
        .groupBy("id")
        .agg(
            collect_list("bucket").alias("buckets"), F.sum("lines").alias("centrality")
        )
    )


def _places(lines: DataFrame, candidates: SavedDataset) -> DataFrame:
    """Return every occurrence of the ``candidates``, with ``line`` set for those that share a bucket.

    A Bloom filter of at most `_SIEVE_WORDS` words finds them without shuffling the corpus. False
    positives are harmless: each is the first line of its own component, so it is kept.
    Falls back to a join when the candidates would saturate the filter.
    """
    shares_bucket = F.col("centrality") > 0
    if candidates.count > _SIEVE_WORDS * _MOST_IDS_PER_WORD:
        matches = join_lookup(lines, candidates, ["id"], "inner")
    else:
        num_words = min(candidates.count // _IDS_PER_WORD + 1, _SIEVE_WORDS)
        word_index = shiftrightunsigned("id", 18) % num_words
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright(id, {shift}) & 63))" for shift in (0, 6, 12)
        )
        mask = expr(mask)
        bloom_filter = candidates.rows.groupBy(word_index.alias("word")).agg(
            bit_or(mask).alias("suspect"),
            bit_or(when(shares_bucket, mask)).alias("mated"),
        )
        matches = lines.withColumn("word", word_index).join(
            broadcast(bloom_filter), "word"
        )
        matches = matches.filter(F.col("suspect").bitwiseAND(mask) == mask)
        shares_bucket = F.col("mated").bitwiseAND(mask) == mask
    return matches.withColumn("line", when(shares_bucket, F.col("line"))).select(
        *lines.columns
    )


def _pair_with_central_lines(
    lsh_candidates: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Pair each line with its highest-centrality candidate, which is likely to be the original.

    Collisions in only one bucket are mostly by chance, and are left to the Hamming distance bound.
    """
    # Break ties by id. A numeric rank, unlike a struct, avoids a sort-based aggregation.
    rank = F.col("centrality") + F.col("id") / 2.0**64
    members = lsh_candidates.filter("centrality > 2").withColumn("rank", rank)
    members = members.select("id", "rank", explode("buckets").alias("bucket"))
    leaders = members.groupBy("bucket").agg(
        max_by("id", "rank").alias("leader"), F.max("rank").alias("rank")
    )
    return (
        join_lookup(members.drop("rank"), save(leaders, scratch), ["bucket"], "inner")
        .filter("id != leader")
        .repartition("id")
        .groupBy("id", "leader", "rank")
        .count()
        .filter("count > 1")
        .groupBy("id")
        .agg(max_by("leader", "rank").alias("other"))
    )


def _shingle_hashes(line: str, config: SimilarityConfig) -> Column:
    """Return the 64-bit hashes of a line's shingles, including duplicates.

    A line shorter than the shingle length is treated as a single shingle.
    """
    shingle_bytes = 4 * config.shingle_chars

    def hash_shingles(code_units: Column) -> Column:
        starts = sequence(lit(1), octet_length(code_units) - shingle_bytes + 1, lit(4))
        return transform(
            starts, lambda start: xxhash64(substring(code_units, start, shingle_bytes))
        )

    # A lambda argument, unlike a column, is not copied on every read.
    hashes = transform(array(encode(line, "UTF-32")), hash_shingles)[0]
    is_short = substring(line, config.shingle_chars, 1) == ""
    return when(is_short, array(xxhash64(line))).otherwise(hashes)


def _verify_pairs(
    pairs: DataFrame, texts: SavedDataset, config: SimilarityConfig
) -> DataFrame:
    """Return the (``id``, ``other``) pairs whose Jaccard similarity meets the threshold."""
    pairs = join_lookup(
        join_lookup(pairs, texts, ["id"]).toDF("other", "id", "other_line"),
        texts,
        ["id"],
    )
    # array_union preserves order, so the sentinel's position gives this line's distinct shingle count.
    with_sentinel = array_append(_shingle_hashes("line", config), 0)
    shingle_sets = pairs.withColumn(
        "theirs", array_distinct(_shingle_hashes("other_line", config))
    )
    sizes = shingle_sets.withColumn(
        "union", array_union(with_sentinel, "theirs")
    ).select(
        "id",
        "other",
        (array_size("union") - 1).alias("either"),
        (array_position("union", 0) - 1 + array_size("theirs")).alias("total"),
    )
    similarity = (F.col("total") - F.col("either")) / F.col("either")
    return (
        enable_shuffle_reuse(sizes)
        .filter(similarity >= config.threshold)
        .select("id", "other")
    )


def _find_unresolved_buckets(
    lsh_candidates: DataFrame,
    roots: SavedDataset,
    checked_pairs: SavedDataset,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Two-line buckets whose pair is in ``checked_pairs`` are skipped. Each member has its ``root``,
    and its bucket's ``largest`` component and number of ``lines``.
    """
    with_roots = replace_with_roots(
        lsh_candidates.withColumn("root", F.col("id")), roots, "root"
    )
    members = with_roots.select("id", "root", explode("buckets").alias("bucket"))
    spanning_buckets = (
        members.groupBy("bucket", "root")
        .agg(count("*").alias("count"), F.min("id").alias("id"))
        .groupBy("bucket")
        .agg(
            max_by("root", "count").alias("largest"),
            F.sum("count").alias("lines"),
            F.min("id").alias("low"),
            F.max("id").alias("high"),
        )
        .filter("low != high")
    )
    pairs = checked_pairs.rows.selectExpr(
        "least(id, other) low", "greatest(id, other) high", "2L lines"
    )
    unresolved = join_lookup(
        spanning_buckets, replace(checked_pairs, rows=pairs), pairs.columns, "left_anti"
    )
    return join_lookup(
        members, save(unresolved.drop("low", "high"), scratch), ["bucket"], "inner"
    )


def _find_unresolved_pairs(
    members: SavedDataset,
    lsh_candidates: SavedDataset,
    texts: SavedDataset,
    config: SimilarityConfig,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return same-bucket pairs from different components that may meet the threshold.

    Only lines outside a bucket's largest component are on the left side of the self-join, and each
    pair is emitted only for its lowest shared bucket. The Hamming distance between two parity
    bitmaps is a lower bound on the size of the symmetric difference of their shingle sets. The same
    holds for the bitmaps XOR-folded to a few words, which are checked first.
    """
    bitmaps = _parity_maps(
        join_lookup(texts.rows, members, ["id"], "left_semi"), config
    )
    bitmaps = save(
        join_lookup(bitmaps, lsh_candidates, ["id"]).drop("centrality"), scratch
    )
    # Without null checks, the join's generated code is small enough to be JIT-compiled. It reads
    # top-level columns for every pair, but struct fields only when a condition needs them.
    fold_cols = (expr(xor_expr).alias(name) for name, xor_expr in _FOLDS.items())
    bitmap_struct = struct(*_PARITY, "buckets").alias("map")
    packed = bitmaps.rows.fillna(0, _PARITY).select(
        "id", "shingles", bitmap_struct, *fold_cols
    )
    members = join_lookup(members.rows, replace(bitmaps, rows=packed), ["id"], "inner")
    members = members.withColumn("parts", ceil(F.col("lines") / config.part_rows))

    line_cols = ["id", "root", "shingles", "map", *_FOLDS]
    all_salts = explode(sequence(lit(0), F.col("parts") - 1)).alias("part")
    left = members.filter("root != largest").select("bucket", all_salts, *line_cols)
    right = members.select(
        "bucket", pmod("id", "parts").alias("part"), "largest", *line_cols
    )
    right = right.withColumnsRenamed({name: f"other_{name}" for name in line_cols})

    total_shingles = F.col("shingles").cast("double") + F.col("other_shingles")
    # At similarity t, (1 - t) / (1 + t) of all shingles are unshared. Add one to allow for rounding.
    max_distance = (
        total_shingles * ((1 - config.threshold) / (1 + config.threshold)) + 1
    )
    folds_within_bound = _hamming_distance(_FOLDS) < max_distance
    bitmaps_within_bound = (
        _hamming_distance(f"map.{word}" for word in _PARITY) < max_distance
    )
    is_canonical_order = expr("other_root = largest OR root < other_root")
    is_first_bucket = expr(
        "bucket <= array_min(array_intersect(map.buckets, other_map.buckets))"
    )
    pairs = left.join(right, ["bucket", "part"])
    pairs = pairs.filter(
        folds_within_bound & is_canonical_order & bitmaps_within_bound & is_first_bucket
    )
    return pairs.select("id", F.col("other_id").alias("other"))


def _hamming_distance(words: Iterable[str]) -> Column:
    """Count the differing bits between the ``words`` columns and their ``other_`` counterparts.

    Counts are summed as doubles, which represent them exactly and avoid overflow checks.
    """
    return reduce(
        add, (expr(f"double(bit_count({word} ^ other_{word}))") for word in words)
    )


def _parity_maps(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Count each line's distinct ``shingles`` and build its parity bitmap.

    Each shingle flips one bit of the `_PARITY` columns. As in `_compute_min_hashes`, shingles are
    batched several per row. Offsets past the end of the set map to no word.
    """
    offsets = range(_SHINGLES_PER_ROW)
    shingles = {f"shingle_{i}": expr(f"get(set, start | {i})") for i in offsets}
    bit_flips = {}
    for i, shingle in enumerate(shingles):
        word_index = f"shiftrightunsigned({shingle}, 6) % {len(_PARITY)}"
        bit_flips[f"word_{i}"] = expr(f"coalesce({word_index}, -1)")
        bit_flips[f"bit_{i}"] = expr(f"shiftleft(1L, int(coalesce({shingle}, 0) & 63))")

    def build_parity_agg(word_index: int) -> Column:
        xor_expr = " ^ ".join(
            f"if(word_{i} = {word_index}, bit_{i}, 0)" for i in offsets
        )
        return expr(f"bit_xor({xor_expr}) AS {_PARITY[word_index]}")

    starts = sequence(lit(0), F.col("shingles") - 1, lit(_SHINGLES_PER_ROW))
    return (
        texts.select("id", array_distinct(_shingle_hashes("line", config)).alias("set"))
        .withColumn("shingles", array_size("set"))
        .withColumn("start", explode(starts))
        .withColumns(shingles)
        .withColumns(bit_flips)
        .groupBy("id")
        .agg(
            F.max("shingles").alias("shingles"),
            *map(build_parity_agg, range(len(_PARITY))),
        )
    )
