"""Mix sources to target weights, interleaved so that any contiguous range approximates the weights.

Each source's documents are shuffled, concatenated once per epoch, and split into blocks with equal
word counts. Schedule slots map to points of the van der Corput sequence, and the cumulative weights
assign each point to a source. A source's k-th slot holds its k-th block. In the first n slots, each
source is within about log n blocks of its share.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    conv,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_count,
    reverse,
    sequence,
    shiftright,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)

from musterroll.llm.steps import (
    SavedDataset,
    join_lookup,
    save,
    text_or_empty,
    with_offset,
    with_text,
)
from musterroll.operators.joins import join_on
from musterroll.sources.scratch import ScratchFolder

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
# A source's documents and slots are sorted in 2^12 buckets, so the work can be spread across tasks.
_BUCKET_BITS = 12


@dataclass(frozen=True)
class Mix:
    """A data mixing plan. Planning shuffles only sizes and ids; `documents` joins the text back in."""

    _docs: DataFrame
    _rows: DataFrame
    _pieces: DataFrame

    def schedule(self) -> DataFrame:
        """Return the schedule, to be read in order of ``slot``, then ``position`` within the block.

        Each row covers ``words`` words of one document, starting at ``first_word``, in the given
        ``epoch`` of its source. Indices are zero-based. Slot numbers are not contiguous.
        """
        return self._pieces.select(
            "slot",
            "position",
            "source",
            "block",
            "doc_id",
            "epoch",
            "first_word",
            "words",
        )

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` per input row."""
        words_used = self._pieces.groupBy("row").agg(F.sum("words").alias("taken"))
        return self._rows.join(words_used, "row", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Return each input row once for every time the mix samples it.

        The document in which a source reaches its target is truncated at that point, and its
        ``n_chars`` column, if present, is updated.
        """
        samples = self._pieces.groupBy("doc_id", "digest", "size", "row", "epoch").agg(
            F.sum("words").alias("words")
        )
        contents = self._docs.select(
            "doc_id", _row_hash(self._docs), struct("*").alias("doc")
        )
        contents = contents.select(struct("doc_id", "digest").alias("key"), "doc")
        samples = samples.withColumn("key", struct("doc_id", "digest"))

        is_truncated = col("words") < col("size")
        words = F.slice(split("doc.text", _WORD_END), 1, col("words").cast("int"))
        truncated_doc = with_text(self._docs, array_join(words, ""))
        return (
            contents.dropDuplicates(["key"])
            .join(samples, "key")
            .select(
                when(is_truncated, truncated_doc).otherwise(col("doc")).alias("doc")
            )
            .select("doc.*")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    volume: float = 1.5,
    max_repeats: float = 2.0,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Allocate ``volume`` times the word count of ``docs`` (doc_id, text, source) across sources.

    ``weights`` has the columns ``source`` and ``weight``. Each target is capped at ``max_repeats``
    times its source's size, and the excess is redistributed by weight. Targets are rounded to the
    nearest word, so a source's last block may be partial. The result is deterministic.

    Null is treated as a regular source. Sources without a positive weight are excluded, as are
    null, empty and blank texts. Duplicate rows and rows with a null id are separate documents.
    Texts of any length are read in full, other columns are ignored, and empty input returns no rows.
    """
    scratch = ScratchFolder(docs.sparkSession, "mix")
    word_count = regexp_count(text_or_empty(), lit(_WORD)).cast("long").alias("size")
    sort_hash = xxhash64("doc_id", "text").alias("lot")
    doc_stats = docs.select("doc_id", "source", word_count, sort_hash, _row_hash(docs))
    doc_stats = save(
        doc_stats.withColumn("row", monotonically_increasing_id()), scratch
    ).rows

    sources = _allocate_targets(doc_stats, weights, volume, max_repeats, scratch)
    doc_stats = join_lookup(doc_stats, sources, ["source"], spread=["row"])
    blocks = _build_blocks(doc_stats, ceil(max_repeats), block_words, seed)
    slots = _assign_slots(sources, block_words, scratch)
    return Mix(
        docs, doc_stats, join_on(blocks, slots, ["source", "block"], null_safe=True)
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point, nulls last."""
    order = col("source").asc_nulls_last()
    sources = docs.select("source").distinct().repartitionByRange(order)
    sources = sources.withColumn("range", spark_partition_id())
    sources = save(sources, ScratchFolder(docs.sparkSession, "sources")).rows
    ranked = with_offset(sources, "rank", lit(1), bucket=col("range"), order=[order])
    weight = lit([float(weight) for weight in cycle])[
        (col("rank") % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _row_hash(docs: DataFrame) -> Column:
    """Hash all columns to distinguish rows that share an id."""
    values = [
        col("`" + name.replace("`", "``") + "`").cast("string") for name in docs.columns
    ]
    return xxhash64(*values, *map(isnull, values)).alias("digest")


def _allocate_targets(
    doc_stats: DataFrame,
    weights: DataFrame,
    volume: float,
    max_repeats: float,
    scratch: ScratchFolder,
) -> SavedDataset:
    """Compute each source's target word count by water-filling.

    The words per unit of weight increase until the uncapped sources use up the remaining budget.
    """
    sizes = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    sources = join_on(sizes, weights, ["source"], "left", null_safe=True)
    weight = greatest("weight", lit(0.0))
    max_words = col("source_size") * float(max_repeats)
    sources = save(sources, scratch).rows

    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= max_words
        remaining_words, uncapped_weight = sources.agg(
            F.sum("source_size") * float(volume)
            - F.sum(when(is_capped, col("source_size")).otherwise(0))
            * float(max_repeats),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            break
        words_per_weight = remaining_words / uncapped_weight

    target = least(weight * words_per_weight, max_words)
    quota = least(F.round(target).cast("long"), floor(max_words))
    columns = "source", "source_size", target.alias("target"), quota.alias("quota")
    return save(sources.select(*columns), scratch)


def _build_blocks(
    doc_stats: DataFrame, epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Return the document segments in each ``block`` of each source, up to the source's quota."""
    epoch_docs = (
        doc_stats.filter("size > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(max(epochs, 1) - 1))))
        .filter(col("epoch") * col("source_size") < col("quota"))
        .withColumn("lot", xxhash64(lit(seed), "epoch", "lot"))
    )
    doc_offsets = with_offset(
        epoch_docs,
        "start",
        col("size"),
        keys=["source", "epoch"],
        bucket=shiftright("lot", 64 - _BUCKET_BITS),
        order=["lot", "doc_id", "digest", "row"],
    ).withColumn("start", col("start") + col("epoch") * col("source_size"))

    overlapping_blocks = expr(
        f"sequence(start div {block_words}, (end - 1) div {block_words})"
    )
    block_start = col("block") * block_words
    segment_start = greatest("start", block_start)
    segment_end = least("end", block_start + block_words)
    return (
        doc_offsets.filter("start < quota")
        .withColumn("end", least(col("start") + col("size"), "quota"))
        .withColumn("block", explode(overlapping_blocks))
        .select(
            *("source", "block", "doc_id", "digest", "size", "row", "epoch"),
            (segment_start - block_start).alias("position"),
            (segment_start - col("start")).alias("first_word"),
            (segment_end - segment_start).alias("words"),
        )
    )


def _assign_slots(
    sources: SavedDataset, block_words: int, scratch: ScratchFolder
) -> DataFrame:
    """Assign each ``slot`` a ``source`` and a ``block``, which is its rank among that source's slots.

    Weights are measured in blocks, and their total is padded to a power of two, n. The first n
    points of the sequence cover every integer below n once, so each source gets exactly the slots
    it needs.
    """
    spark = sources.rows.sparkSession
    num_blocks = expr(f"(quota + {block_words - 1}) div {block_words}").alias("blocks")
    allocations = sources.rows.filter("quota > 0").select("source", num_blocks)
    slot_bits = max(
        (allocations.agg(F.sum("blocks")).first()[0] or 0) - 1, 0
    ).bit_length()
    bucket = shiftright(xxhash64("source"), 64 - _BUCKET_BITS)
    allocations = with_offset(
        allocations, "low", col("blocks"), bucket=bucket, order=["source"]
    )

    # Match points to intervals with a binned range join, using more grid cells than sources.
    cell_bits = max(0, slot_bits - max(_BUCKET_BITS, sources.count.bit_length()))
    high = col("low") + col("blocks") - 1
    cells = sequence(shiftright("low", cell_bits), shiftright(high, cell_bits))
    intervals = save(allocations.withColumn("cell", explode(cells)), scratch)

    bit_reversed = conv(reverse(lpad(F.bin("id"), max(slot_bits, 1), "0")), 2, 10).cast(
        "long"
    )
    points = spark.range(1 << slot_bits).select(
        col("id").alias("slot"), bit_reversed.alias("point")
    )
    points = points.withColumn("cell", shiftright("point", cell_bits))
    candidates = join_lookup(points, intervals, ["cell"], "inner")
    return with_offset(
        candidates.filter(col("point").between(col("low"), high)).select(
            "slot", "source"
        ),
        "block",
        lit(1),
        keys=["source"],
        bucket=shiftright("slot", (slot_bits + 1) // 2),
        order=["slot"],
    )
