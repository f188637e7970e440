"""Remove passages of several lines that occur again elsewhere in the corpus.

Texts are cut into chunks of lines where a rolling hash over the hashes of
neighbouring lines says so, which finds the same chunks wherever a passage moves.
Chunks that repeat settle most of a long passage. What they don't cover, such as
short passages and a long one's ends, is found by every two neighbouring lines.
Of equal pieces the first one stays: that of the smallest document id, then the
smallest place. Pieces are equal if 128-bit BLAKE2 digests of their bytes are.

Only lines with words count as neighbours; the lines between them, blank or
ruled, belong to the piece. So a heading between blank lines is no passage, but a
single line of ``LONG_LINE`` words or more is, in a text of several lines.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.arrow import free_name, map_slices
from headway.llm.storage import written

LEAST_LINES = 2
DIVISOR = 2
LONG_LINE = 50
WORD = re.compile(r"\w")
TEXT = ["doc_id", "text_hash"]


def _chunks(lines: list[str]) -> list[tuple[int, int]]:
    """(first line, line after the last) of each chunk of two lines or more."""
    hashes = np.array([xxhash.xxh3_64_intdigest(line) for line in lines], np.uint64)
    rolled = hashes.copy()
    rolled[1:] += hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)
    out, start = [], 0
    for end in (np.flatnonzero((rolled >> np.uint64(20)) % np.uint64(DIVISOR) == 0) + 1).tolist():
        if end - start >= LEAST_LINES and len(lines) - end >= LEAST_LINES:
            out.append((start, end))
            start = end
    return [*out, (start, len(lines))]


def pieces(text: str) -> list[tuple[bool, int | None, int, int, bytes]]:
    """The chunks of ``text``, every two neighbouring lines, and every long line.

    Each has: whether it is a chunk, the first line of the chunk that it lies in (none, if it reaches
    into the next), its own first line, the line after its last, and its digest.
    """
    lines = text.split("\n")
    at = [k for k, line in enumerate(lines) if WORD.search(line)]
    if len(at) < LEAST_LINES:
        return []
    spans: list[tuple[bool, int | None, int, int]] = []
    for first, end in _chunks([lines[k] for k in at]):
        chunk = at[first]
        spans.append((True, chunk, chunk, at[end - 1] + 1))
        spans += [(False, chunk if k + 1 < end else None, at[k], at[k + 1] + 1)
                  for k in range(first, min(end, len(at) - 1))]
        spans += [(False, chunk, k, k + 1) for k in at[first:end] if len(lines[k].split()) >= LONG_LINE]
    return [(*span, hashlib.blake2b("\n".join(lines[span[2]:span[3]]).encode(), digest_size=16).digest())
            for span in spans]


def _later_copies(found: DataFrame) -> DataFrame:
    """The pieces that an earlier one equals. One that overlaps the first of its kind is a part of that."""
    place = F.struct(*TEXT, "start")
    firsts = (found.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    elsewhere = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("text_hash") != F.col("first.text_hash"))
    return found.join(firsts, "digest").where(elsewhere | (F.col("start") >= F.col("first.start") + F.col("stop")
                                                           - F.col("start"))).drop("first", "digest")


def repeated_pieces(docs: DataFrame) -> DataFrame:
    """Per text with any, ``removals``: the (start, stop) of the pieces that repeat earlier ones.

    A text is named by its ``doc_id`` and ``text_hash``, so rows that share an id are told apart. Repeats grow
    with the corpus, so they are merged with other tables, never broadcast.
    """
    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("text_hash", T.IntegerType()), T.StructField("is_chunk", T.BooleanType()),
        T.StructField("chunk", T.IntegerType()), T.StructField("start", T.IntegerType()),
        T.StructField("stop", T.IntegerType()), T.StructField("digest", T.BinaryType())])
    texts = (docs.where("doc_id is not null and text is not null")
             .select("doc_id", F.hash("text").alias("text_hash"), "text"))

    def cut(rows: dict[str, list]) -> dict:
        found = [(d, h, *piece) for d, h, text in zip(*(rows[c] for c in (*TEXT, "text"))) for piece in pieces(text)]
        return dict(zip(schema.names, zip(*found))) or {name: [] for name in schema.names}

    found = written(map_slices(texts, cut, schema), "line-pieces")
    settled = written(_later_copies(found.where("is_chunk")), "repeated-chunks")
    open_pieces = found.where("not is_chunk").join(settled.select(*TEXT, "chunk").hint("merge"), [*TEXT, "chunk"], "left_anti")
    removals = settled.select(*TEXT, "start", "stop").union(_later_copies(open_pieces).select(*TEXT, "start", "stop"))
    return written(removals.groupBy(*TEXT).agg(F.collect_set(F.struct("start", "stop")).alias("removals")),
                   "repeated-lines")


def drop_repeated_lines(docs: DataFrame, count_col: str | None = None) -> DataFrame:
    """``docs`` without the passages that repeat earlier ones, with its own columns.

    Every row stays, one whose whole text repeats others with an empty text. Rows with a null id or text stay
    as they are, and so do equal rows. ``n_chars``, if there is one, counts the new text. ``count_col`` adds the
    number of lines removed.
    """
    id_col, hash_col, found_col = (free_name(docs, name) for name in ("removal_id", "removal_hash", "removals"))
    removals = repeated_pieces(docs).withColumnsRenamed({"doc_id": id_col, "text_hash": hash_col,
                                                         "removals": found_col})
    joined = docs.join(removals.hint("merge"), (docs["doc_id"] == removals[id_col])
                       & (F.hash(docs["text"]) == removals[hash_col]), "left").drop(id_col, hash_col)
    schema = T.StructType([*docs.schema.fields, *([T.StructField(count_col, T.LongType())] if count_col else [])])

    def rebuild(rows: dict[str, list]) -> dict:
        removed = []
        for k, (text, found) in enumerate(zip(rows["text"], rows.pop(found_col))):
            gone = {line for r in found or () for line in range(r["start"], r["stop"])}
            if gone:
                rows["text"][k] = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
            removed.append(len(gone))
        if "n_chars" in rows:
            rows["n_chars"] = [n if t is None else len(t) for n, t in zip(rows["n_chars"], rows["text"])]
        return {**rows, count_col: removed}

    return map_slices(joined, rebuild, schema)


def line_report(docs: DataFrame) -> DataFrame:
    """For each document its number of lines, how many were removed, and a digest of what is left."""
    lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long")
    cleaned = drop_repeated_lines(docs.select("doc_id", "text"), "n_removed_lines")
    return cleaned.select("doc_id", F.when(F.coalesce("text", F.lit("")) == "", F.lit(0)).otherwise(lines).alias("n_lines_left"),
                          "n_removed_lines", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
