"""Pack tokenised documents into training sequences that all have the corpus's mix of sources.

Every source is a queue of documents. The queues are cut into partitions, each with the
same share of every source. There, they take turns by deficit round-robin: in each round a
source earns its share of a sequence in tokens, and sends documents, or parts of long
ones, while its credit lasts. What is left of it counts in the next sequence.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from headway.llm.arrow import map_slices, whole_runs
from headway.llm.storage import written

SEQUENCE = 4096
PARTITION_SEQUENCES = 512
PACKET = 1024  # a longer document is sent in parts, so that it doesn't fill sequences alone


# A word of Latin letters, which lower-casing leaves composed, and punctuation after it: two pieces to these tokenizers.
LATIN_WORD = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-/:-@\[-`{-~]{0,20})")


def byte_characters() -> dict[int, str]:
    """The characters that stand for the bytes in byte-level vocabularies that are not printable by themselves."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {byte: chr(256 + n) for n, byte in enumerate(b for b in range(256) if b not in printable)}


class WordTokenizer(dict):
    """A tokenizer of lower-case words, whose tokens never reach over white space, that remembers words.

    It is itself the memory: the tokens of each word as unsigned 32-bit integers. Most words of a text are frequent
    ones, so this saves most of the work. Once ``remembered`` words are known, they become the older half of the
    memory, of which only words that come again are kept.
    """

    def __init__(self, path: str, remembered: int = 300_000, longest: int = 40):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks run side by side already
        self.tokenizer, self.older, self.long = Tokenizer.from_file(path), {}, []
        self.model, self.remembered, self.longest = self.tokenizer.model, remembered, longest
        self.characters, self.marks = byte_characters(), lru_cache(maxsize=10_000)(self.piece)

    def piece(self, text: str) -> bytes:
        """The tokens of one piece of a word, given as the characters of its bytes."""
        return array("I", [t.id for t in self.model.tokenize(text)]).tobytes()

    def letters(self, word: str) -> bytes:
        """The tokens of Latin letters, which need no rules but the model's."""
        word = word.lower()
        return self.piece(word if word.isascii() else word.encode().decode("latin-1").translate(self.characters))

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            if pieces := LATIN_WORD.fullmatch(word):
                letters, marks = pieces.groups()
                ids = self.get(letters) or self.letters(letters)
                if marks:
                    ids += self.marks(marks)
            else:
                ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
            if len(word) > self.longest:
                self.long.append(word)
        self[word] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The tokens of each text as unsigned 32-bit integers."""
        out = [b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))) for text in texts]
        for word in self.long:
            del self[word]
        self.long.clear()
        if len(self) > self.remembered:
            self.older = dict(self)
            self.clear()
        return out


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return WordTokenizer(path)


def tokenise(docs: DataFrame, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """``doc_id, source, n_tokens, ids`` of each document: its tokens and ``end_id``, as unsigned 32-bit integers.

    A null text counts as empty and gives ``end_id`` alone. ``tokenizer_path`` names a file of the tokenizers
    library. ``task`` and ``before`` place a document in its source's queue: the task that read it, and the tokens
    of the source that this task read before it.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("source", T.StringType()),
                           *[T.StructField(c, T.LongType()) for c in ("n_tokens", "task", "before")],
                           T.StructField("ids", T.BinaryType())])
    so_far, end = Counter(), np.array([end_id], "<u4").tobytes()

    def work(rows: dict[str, list]) -> dict:
        ids = [i + end for i in word_tokenizer(tokenizer_path).encode([t or "" for t in rows["text"]])]
        before = []
        for source, i in zip(rows["source"], ids):
            before.append(so_far[source])
            so_far[source] += len(i) // 4
        return {**rows, "n_tokens": [len(i) // 4 for i in ids], "task": [TaskContext.get().partitionId()] * len(ids),
                "before": before, "ids": ids}

    return map_slices(docs.select("doc_id", F.col("source").cast("string").alias("source"), "text"), work, schema, 200)


def queues(tokens: DataFrame) -> DataFrame:
    """Per source and task of ``tokens``: the tokens of the source in earlier tasks, and in all (``source_tokens``)."""
    read = tokens.groupBy("source", "task").agg(F.sum("n_tokens").alias("n"))
    source = Window.partitionBy("source")
    return read.select("source", "task", F.sum("n").over(source).alias("source_tokens"),
                       (F.sum("n").over(source.orderBy("task")) - F.col("n")).alias("earlier"))


def rounds(sources: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The order in which documents, or parts of them, are sent: (document, first token, tokens).

    Documents of one source are neighbours and form its queue.
    """
    edges = np.flatnonzero(np.concatenate([[True], sources[1:] != sources[:-1], [True]]))
    heads, ends = edges[:-1].tolist(), edges[1:].tolist()
    earned = [SEQUENCE * lengths[a:b].sum() / lengths.sum() for a, b in zip(heads, ends)]
    credit, sent, sizes = [0.0] * len(heads), [0] * len(heads), lengths.tolist()
    open_ = list(range(len(heads)))
    while open_:
        for q in open_:
            credit[q] += earned[q]
            while heads[q] < ends[q]:
                size = min(PACKET, sizes[heads[q]] - sent[q])
                if size > credit[q]:
                    break
                yield heads[q], sent[q], size
                credit[q] -= size
                sent[q] += size
                if sent[q] == sizes[heads[q]]:
                    heads[q], sent[q] = heads[q] + 1, 0
        open_ = [q for q in open_ if heads[q] < ends[q]]


def sequence_starts(total: int) -> np.ndarray:
    """Where sequences start that hold ``total`` tokens: whole ones, then ever shorter powers of two, so none is padded."""
    rest = total % SEQUENCE
    sizes = [SEQUENCE] * (total // SEQUENCE) + [1 << k for k in range(SEQUENCE.bit_length() - 1, -1, -1) if rest >> k & 1]
    return np.cumsum([0, *sizes])


def packed(sources: np.ndarray, lengths: np.ndarray) -> dict[str, np.ndarray]:
    """Pieces of one partition: ``row`` (the document's number here), ``first``, ``length``, ``sequence`` and ``offset``."""
    row, first, size = np.array(list(rounds(sources, lengths)), np.int64).reshape(-1, 3).T
    # Parts of a document that follow each other are one piece.
    new = np.concatenate([[True], (row[1:] != row[:-1]) | (first[1:] != first[:-1] + size[:-1])])
    at = np.cumsum(size) - size
    total, row, first, at = int(size.sum()), row[new], first[new], at[new]
    starts = sequence_starts(total)
    cuts = np.unique(np.concatenate([at, starts]))
    begin = cuts[:-1]
    piece = np.searchsorted(at, begin, side="right") - 1
    sequence = np.searchsorted(starts, begin, side="right") - 1
    return {"row": row[piece], "first": first[piece] + begin - at[piece], "length": np.diff(cuts),
            "sequence": sequence, "offset": begin - starts[sequence]}


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """Sequences of at most 4096 tokens from all documents, as pieces of documents.

    Each row of the result is a piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``. Every
    token is in exactly one piece, and the pieces of a sequence follow each other without a gap. A source's
    target in each sequence is its share of all tokens, the only one that holds to the end when every token is
    used once. The fraction of a token that a partition leaves a source short goes to the next partition.
    A null source is one of its own. Rows that share an id are separate documents. No rows give none.
    """
    spark = docs.sparkSession
    tokens = written(tokenise(docs, tokenizer_path, end_id), "document-tokens")
    # One row per source and task; as a stored table it is broadcast if it is small enough for that.
    places = written(queues(tokens), "source-queues")
    total = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    partitions = max(1, -(-total // (SEQUENCE * PARTITION_SEQUENCES)))

    def edge(partition: str) -> str:
        """Tokens of a source before a partition; the product may exceed 64 bits."""
        return f"(cast({partition} as decimal(19)) * cast(source_tokens as decimal(19))) div {partitions}"

    near = f"cast(start as decimal(19)) * {partitions} div source_tokens"
    far = f"cast(start + n_tokens as decimal(19)) * {partitions} div source_tokens"
    t, q = tokens.alias("t"), places.alias("q")
    placed = t.join(q, F.col("t.source").eqNullSafe(F.col("q.source")) & (F.col("t.task") == F.col("q.task"))).select(
        "t.*", "source_tokens", (F.col("earlier") + F.col("before")).alias("start")).select(
        "*", F.explode(F.expr(f"sequence(greatest({near} - 1, 0), least({far} + 1, {partitions - 1}))")).alias("part"))
    slices = placed.withColumns({
        "skipped": F.expr(f"greatest({edge('part')} - start, 0)"),
        "held": F.expr(f"least({edge('part + 1')} - start, n_tokens)")}).where("held > skipped").select(
        "part", "source", "start", "doc_id", "skipped", (F.col("held") - F.col("skipped")).alias("held"),
        F.col("n_tokens").alias("doc_tokens"), F.expr("substring(ids, int(4 * skipped + 1), int(4 * (held - skipped)))").alias("ids"))
    schema = T.StructType([docs.schema["doc_id"], *[T.StructField(c, T.LongType()) for c in ("start", "length")],
                           T.StructField("ids", T.BinaryType()),
                           *[T.StructField(c, T.LongType()) for c in ("doc_tokens", "sequence_id", "offset")]])

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_runs(batches, ["part"]):
            parts = table.column("part").to_numpy()
            for part in np.unique(parts):
                rows = table.filter(pa.array(parts == part))
                source = rows.column("source").combine_chunks().dictionary_encode(null_encoding="encode").indices
                found = packed(source.to_numpy(), rows.column("held").to_numpy())
                docs_, ids = rows.column("doc_id").take(pa.array(found["row"])), rows.column("ids").to_pylist()
                cut = [ids[r][4 * a:4 * (a + n)] for r, a, n in zip(*(found[c].tolist() for c in ("row", "first", "length")))]
                yield pa.RecordBatch.from_arrays([
                    docs_.combine_chunks(), pa.array(found["first"] + rows.column("skipped").to_numpy()[found["row"]]),
                    pa.array(found["length"]), pa.array(cut, pa.binary()),
                    pa.array(rows.column("doc_tokens").to_numpy()[found["row"]]),
                    pa.array(found["sequence"] + int(part) * 2 * PARTITION_SEQUENCES), pa.array(found["offset"])],
                    names=schema.names)

    return (slices.repartition(partitions, "part").sortWithinPartitions("part", "source", "start")
            .mapInArrow(sequences, schema))


def packing_report(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The pieces of all sequences, with a checksum of their tokens."""
    return pack(docs, tokenizer_path).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                                             "sequence_id", "offset")
