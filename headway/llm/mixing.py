"""Mix document sources to target weights in fixed-length blocks of words.

The words of each source, in a fixed pseudorandom order of its documents, are
packed into blocks. A source's target decides how many block slots it gets in
the mix. The slots are dealt to output shards by multinomial draws. Slot ``i``
of a source takes the block at position ``i`` of a pseudorandom permutation of
its blocks, and of another permutation once all blocks are used.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.arrow import free_name, map_slices
from headway.llm.storage import written

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
BUCKETS = 4096
# A source has at least about this many blocks, shorter ones if need be, so that whole blocks can meet its target.
LEAST_BLOCKS = 64
# Slots made from one row, and by one task.
SLOT_RUN, TASK_SLOTS = 65_536, 4_000_000


def source_targets(sizes: list[int], weights: list[float], share: float = 1.5, most: float = 2.0) -> list[float]:
    """Words to take from each source: ``share`` of all words by weight, at most ``most`` times a source's size.

    What a source cannot give is shared among the others by weight.
    """
    targets, left = [0.0] * len(sizes), share * sum(sizes)
    open_ = list(range(len(sizes)))
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = most * sizes[i]
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def deal_slots(slots: list[int], shards: int, seed: int) -> np.ndarray:
    """How many slots of each source go to each output shard (rows: shards).

    Every shard is a multinomial draw by what the sources have left; the last one takes the rest.
    """
    rng, left = np.random.default_rng(seed), np.array(slots, np.int64)
    out = np.zeros((shards, len(slots)), np.int64)
    for k in range(shards):
        if total := int(left.sum()):
            drawn = left if k == shards - 1 else rng.multinomial(total // (shards - k), left / total)
            out[k] = np.minimum(drawn, left)
            left = left - out[k]
    return out


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Position of each ``index`` below ``size`` in a pseudorandom permutation chosen by ``key``.

    A four-round Feistel network over the next power of four, repeated until the value is below ``size``.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.int64) + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, key, open_ = index.astype(np.uint64), key.astype(np.uint64), np.arange(len(index))
    while len(open_):
        h, m, k = half[open_], mask[open_], key[open_]
        left, right = out[open_] >> h, out[open_] & m
        for turn in range(4):
            mixed = (right + k + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(33)) & m)
        out[open_] = (left << h) | right
        open_ = open_[out[open_] >= size[open_].astype(np.uint64)]
    return out.astype(np.int64)


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             block_words: int = 64, shards: int = 64, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """The documents' places in their sources, and the blocks that each output shard takes.

    First frame, one row per document: ``doc_id``, ``source_no``, ``size``, ``source_size``, ``target``,
    ``start``, the number of its source's words before it, and ``row_no``, which tells rows with the same id
    apart, and ``block_words``, the length of its source's blocks: that given, or less for a small source.
    Second frame, one row per slot: ``source_no``, ``shard``, ``turn`` (how often the block was used before)
    and ``block``. Weights repeat 5, 2, 1 over the sources by code point, a null source last. One row per
    source is collected; ``sources`` are expected to be few, documents are not.
    """
    spark = docs.sparkSession
    sized = written(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    totals = {r.source: r.size for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted((s for s in totals if s is not None)) + [None] * (None in totals)
    sizes = [totals[s] for s in names]
    targets = source_targets(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(names))])
    lengths = [max(1, min(block_words, n // LEAST_BLOCKS)) for n in sizes]
    blocks = [-(-n // length) for n, length in zip(sizes, lengths)]
    slots = [min(2 * b, round(t / n * b)) if n else 0 for n, b, t in zip(sizes, blocks, targets)]

    sources = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(zip(names, sizes, targets, lengths))],
        "source_no int, name string, source_size long, target double, block_words long")
    order = ["doc_id", "size"]
    known = (sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")
             .withColumn("bucket", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BUCKETS))))
    before = (known.groupBy("source_no", "bucket").agg(F.sum("size").alias("n"))
              .withColumn("base", F.sum("n").over(Window.partitionBy("source_no").orderBy("bucket")) - F.col("n"))
              .drop("n"))
    inside = Window.partitionBy("source_no", "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = (known.withColumn("upto", F.sum("size").over(inside)).withColumn("row_no", F.row_number().over(inside))
              .join(before, ["source_no", "bucket"])
              .withColumn("start", F.col("base") + F.col("upto") - F.col("size")).drop("base", "upto", "bucket"))

    dealt = deal_slots(slots, shards, seed)
    starts = np.cumsum(dealt, axis=0) - dealt
    ranges = [(i, k, int(starts[k, i]), int(dealt[k, i]), blocks[i])
              for i in range(len(names)) for k in range(shards) if dealt[k, i]]
    ranges = spark.createDataFrame(ranges, "source_no int, shard int, first long, n long, n_blocks long")

    @F.pandas_udf(T.LongType())
    def block_of(slot: pd.Series, n_blocks: pd.Series, source_no: pd.Series) -> pd.Series:
        turn = slot // n_blocks
        key = (source_no.astype("int64") * 1_000_003 + turn) * 1_000_003 + seed
        return pd.Series(permuted((slot % n_blocks).to_numpy(), n_blocks.to_numpy(), key.to_numpy()))

    runs = ranges.select("source_no", "shard", "n_blocks", (F.col("first") + F.col("n") - 1).alias("last"),
                         F.explode(F.expr(f"sequence(first, first + n - 1, {SLOT_RUN})")).alias("first"))
    tasks = max(spark.sparkContext.defaultParallelism, -(-sum(slots) // TASK_SLOTS))
    taken = (runs.repartition(tasks, "source_no", "first")
             .select("source_no", "shard", "n_blocks",
                     F.explode(F.expr(f"sequence(first, least(last, first + {SLOT_RUN - 1}))")).alias("slot"))
             .select("source_no", "shard", F.expr("slot div n_blocks").cast("int").alias("turn"),
                     block_of("slot", "n_blocks", "source_no").alias("block")))
    return placed, taken


def _pieces(placed: DataFrame) -> DataFrame:
    """One row for each block that a document has words in; a document without words has one with a null block."""
    return placed.withColumn("block", F.explode_outer(F.expr(
        "if(size > 0, sequence(start div block_words, (start + size - 1) div block_words), null)")))


def words_taken(docs: DataFrame, block_words: int = 64, shards: int = 64, seed: int = 7) -> DataFrame:
    """How many words the mix takes from each document, repeats counted, next to sizes and targets.

    One row per input row. A document without words gives none. No document gives more than twice its size.
    Runs with the same seed agree.
    """
    placed, taken = plan_mix(docs, block_words=block_words, shards=shards, seed=seed)
    # The optimizer takes the slots for as small as the ranges they come from; they must not be broadcast.
    uses = taken.groupBy("source_no", "block").agg(F.count("*").alias("uses")).hint("merge")
    words = (F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * F.col("block_words"))
             - F.greatest("start", F.col("block") * F.col("block_words")))
    row = ["doc_id", "size", "source_size", "target", "source_no", "start", "row_no"]
    return (_pieces(placed).join(uses, ["source_no", "block"], "left")
            .groupBy(*row).agg(F.sum(F.coalesce(words * F.col("uses"), F.lit(0))).alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def mix(docs: DataFrame, block_words: int = 1024, shards: int = 64, seed: int = 7) -> DataFrame:
    """The mixed corpus with the columns of ``docs``: the words that the mix takes from each document.

    A row holds what one pass over a source takes from a document, with the white space between its words, so
    a document used twice has two rows. ``n_chars``, if there is one, counts the new text. Documents of which
    nothing is taken, and those without words, are left out. Ids are expected to be unique.
    """
    placed, taken = plan_mix(docs, block_words=block_words, shards=shards, seed=seed)
    mixed_id, ranges_col = free_name(docs, "mixed_id"), free_name(docs, "mixed_ranges")
    ranges = (_pieces(placed.where("size > 0")).join(taken.hint("merge"), ["source_no", "block"])
              .select(F.col("doc_id").alias("mixed_id"), "turn", F.struct(
                  F.greatest(F.lit(0), F.col("block") * F.col("block_words") - F.col("start")).alias("first"),
                  ((F.col("block") + 1) * F.col("block_words") - F.col("start")).alias("stop")).alias("range"))
              .groupBy("mixed_id", "turn").agg(F.array_sort(F.collect_list("range")).alias(ranges_col))
              .select(F.col("mixed_id").alias(mixed_id), ranges_col))
    chosen = docs.join(ranges, docs["doc_id"].eqNullSafe(ranges[mixed_id])).drop(mixed_id)
    word = re.compile(WORD)

    def cut(rows: dict[str, list]) -> dict:
        texts = []
        for text, ranges in zip(rows["text"], rows.pop(ranges_col)):
            starts = [m.start() for m in word.finditer(text)]
            edge = lambda i: starts[i] if i < len(starts) else len(text)
            texts.append("".join(text[edge(r["first"]) if r["first"] else 0:edge(r["stop"])] for r in ranges))
        rows["text"] = texts
        if "n_chars" in rows:
            rows["n_chars"] = list(map(len, texts))
        return rows

    return map_slices(chosen, cut, docs.schema)
