"""Remove every passage of 50 bytes or more that a document with a smaller id has too.

Suffixes that start at content-chosen anchors are range-partitioned by their
leading bytes, with splitters from a sample, and sorted in each bucket. Those
that share their start with another document's are compared over all windows
around the anchor. Starts that very many documents share would fill a bucket;
their windows are grouped by hash instead, which combines equal ones early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm import anchors as A
from headway.llm.arrow import map_slices, whole_runs
from headway.llm.storage import written

BUCKET_BYTES = 16_000_000
SAMPLED_TEXTS = 2000  # at least, and four for each bucket
FREQUENT = 50_000  # documents with the same start, from which on it is kept out of the buckets
SAMPLED_HITS = 20  # how many of them the sample for that is expected to hold
SALTS = 32
SLICE = (4000, 8_000_000)  # rows and bytes of text whose suffixes are dealt together; more compress better


def _joined(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each ends."""
    data = [(t or "").encode() for t in texts]
    return np.frombuffer(b"".join(data), np.uint8), np.cumsum([len(d) for d in data])


def _splitters(texts: DataFrame) -> np.ndarray:
    """Leading bytes that part the anchors' suffixes into buckets of similar size.

    Taken from the anchors of documents whose number grows with that of the buckets. They are sorted in Spark;
    only one of them per bucket comes here.
    """
    buckets = int(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 2
    buckets = max(buckets, 2 * texts.sparkSession.sparkContext.defaultParallelism)
    wanted = max(SAMPLED_TEXTS, 4 * buckets)
    step = max(1, texts.count() // wanted)

    def lead(rows: dict[str, list]) -> dict:
        data, ends = _joined(rows["text"])
        text, at = A.anchors(data, ends)
        keep = at % 8 == 0
        starts = np.concatenate([[0], ends[:-1]])
        found = A.leading_bytes(data, (starts[text] + at)[keep])[0] if keep.any() else np.empty(0, np.uint64)
        return {"lead": (found >> np.uint64(1)).astype(np.int64)}

    schema = T.StructType([T.StructField("lead", T.LongType())])
    chosen = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0)
    sample = written(map_slices(chosen, lead, schema), "suffix-sample")
    every = max(1, sample.count() // buckets)
    edges = sample.orderBy("lead").withColumn("place", F.monotonically_increasing_id()).where(
        F.pmod("place", F.lit(every)) == every // 2)
    return np.sort(np.array([r.lead for r in edges.collect()], np.int64).astype(np.uint64) << np.uint64(1))


def _buckets(splitters: np.ndarray, lead: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """The bucket of each suffix. Leading bytes that fill several buckets are spread over them by the next bytes."""
    low, high = (np.searchsorted(splitters, lead, side=side) for side in ("left", "right"))
    return np.where(high > low, low + 1 + rest % np.maximum(high - low, 1), low)


def _frequent_starts(texts: DataFrame) -> np.ndarray:
    """Sorted keys of the starts that about ``FREQUENT`` documents or more share, judged by a sample of documents."""
    def keys(rows: dict[str, list]) -> dict:
        data, ends = _joined(rows["text"])
        text, at = A.anchors(data, ends)
        if not len(text):
            return {"key": []}
        found = A.start_keys(*A.leading_bytes(data, np.concatenate([[0], ends[:-1]])[text] + at))
        return {"key": np.unique(np.stack([text, found]), axis=1)[1]}

    step = max(1, FREQUENT // SAMPLED_HITS)
    sample = texts.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(step)) == 0)
    counts = map_slices(sample, keys, T.StructType([T.StructField("key", T.LongType())])).groupBy("key").count()
    return np.sort(np.array([r.key for r in counts.where(F.col("count") >= max(2, FREQUENT // step // 2)).collect()], np.int64))


def _frequent_repeats(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``doc_id``, ``at`` and ``mask`` of the windows around ``frequent`` starts that a smaller document has too."""
    def windows(rows: dict[str, list]) -> dict:
        data, ends = _joined(rows["text"])
        text, at = A.anchors(data, ends)
        none = {"doc_id": [], "at": [], "window": [], "check": []}
        if not len(text):
            return none
        starts = np.concatenate([[0], ends[:-1]])
        hot = np.isin(A.start_keys(*A.leading_bytes(data, starts[text] + at)), frequent)
        text, at = text[hot], at[hot]
        if not len(text):
            return none
        around = A.contexts(data, starts[text], ends[text], at + starts[text])
        # Two independent hashes stand for the bytes of a window.
        found = [(text[k], at[k] - a, value.view(np.int64), check.view(np.int64)) for (a, k, value), (_, _, check)
                 in zip(A.window_hashes(*around), A.window_hashes(*around, other=True))]
        if not found:
            return none
        text, at, window, check = map(np.concatenate, zip(*found))
        once = np.unique(np.stack([text, at]), axis=1, return_index=True)[1]
        return {"doc_id": np.array(rows["doc_id"], np.int64)[text[once]], "at": at[once].astype(np.int32),
                "window": window[once], "check": check[once]}

    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("at", T.IntegerType()),
                           T.StructField("window", T.LongType()), T.StructField("check", T.LongType())])
    found = written(map_slices(texts, windows, schema, 200), "frequent-windows")
    firsts = (found.groupBy("window", "check").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
              .where("first_id < last_id").select("window", "check", "first_id", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    return (found.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
            .repartition("window", "check", "salt").join(firsts, ["window", "check", "salt"]).where("doc_id > first_id")
            .select("doc_id", "at", F.lit(1).cast("long").alias("mask")))


def _packed(values: np.ndarray) -> bytes:
    """Compressed bytes; numbers are stored byte by byte, so that small ones take little room."""
    if values.ndim == 1:
        values = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return zstandard.ZstdCompressor(level=3).compress(values.tobytes())


def _read(table: pa.Table, name: str, kind: type, width: int = 1) -> np.ndarray:
    """The values of a column of packed bytes; ``width`` of them per row if that is over 1."""
    parts = [np.frombuffer(zstandard.ZstdDecompressor().decompress(b), np.uint8) for b in table.column(name).to_pylist()]
    if width > 1:
        return np.concatenate(parts).view(kind).reshape(-1, width)
    size = np.dtype(kind).itemsize
    return np.concatenate([np.ascontiguousarray(p.reshape(size, -1).T).view(kind).ravel() for p in parts])


def _dealt(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> dict:
    """One row per bucket with each column's values as packed bytes."""
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    edges = [*first.tolist(), len(order)]
    out = {"bucket": found}
    for name, values in columns.items():
        values = values[order]
        out[name] = [_packed(values[a:b]) for a, b in zip(edges, edges[1:])]
    return out


def _blobs(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField("bucket", T.IntegerType()), *[T.StructField(n, T.BinaryType()) for n in names]])


def repeated_passages(texts: DataFrame, firsts: DataFrame) -> DataFrame:
    """``doc_id`` and ``repeats`` of the documents with windows that a smaller document has too.

    ``repeats`` holds an anchor's position and a bit set of the windows around it. ``texts`` has ``doc_id`` and
    ``text``. Of equal texts only one takes part: the documents in ``firsts``.
    """
    splitters = _splitters(texts.where("doc_id is not null"))
    buckets = len(splitters) + 1
    frequent = _frequent_starts(texts.where("doc_id is not null"))

    def suffixes(rows: dict[str, list]) -> dict:
        data, ends = _joined(rows["text"])
        text, at = A.anchors(data, ends)
        if not len(text):
            return {n: [] for n in ("bucket", "lead", "rest", "doc", "at")}
        lead, rest = A.leading_bytes(data, np.concatenate([[0], ends[:-1]])[text] + at)
        if len(frequent):
            rare = ~np.isin(A.start_keys(lead, rest), frequent)
            text, at, lead, rest = text[rare], at[rare], lead[rare], rest[rare]
        if not len(text):
            return {n: [] for n in ("bucket", "lead", "rest", "doc", "at")}
        return _dealt(_buckets(splitters, lead, rest), {
            "lead": lead, "rest": rest, "doc": np.array(rows["doc_id"], np.int64)[text], "at": at.astype(np.uint32)})

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_runs(batches, ["bucket"]):
            doc, at = _read(table, "doc", np.int64), _read(table, "at", np.uint32)
            rows = A.in_several(_read(table, "lead", np.uint64), _read(table, "rest", np.uint32), doc)
            yield pa.RecordBatch.from_arrays([pa.array(doc[rows]), pa.array(at[rows].astype(np.int32))],
                                             names=["doc_id", "at"])

    def by_bucket(df: DataFrame) -> DataFrame:
        return df.repartition(buckets, "bucket").sortWithinPartitions("bucket")

    found = by_bucket(map_slices(texts.where("doc_id is not null"), suffixes, _blobs(["lead", "rest", "doc", "at"]), *SLICE))
    places = (found.mapInArrow(shared, "doc_id long, at int").join(firsts, "doc_id", "left_semi")
              .groupBy("doc_id").agg(F.collect_set("at").alias("places")))

    def surroundings(rows: dict[str, list]) -> dict:
        some = [k for k, places in enumerate(rows["places"]) if places]
        names = ("around", "before", "after", "doc", "at")
        if not some:
            return {n: [] for n in ("bucket", *names)}
        data, ends = _joined([rows["text"][k] for k in some])
        places = [np.sort(np.array(rows["places"][k], np.int64)) for k in some]
        text, at = np.repeat(np.arange(len(some)), [len(p) for p in places]), np.concatenate(places)
        starts = np.concatenate([[0], ends[:-1]])
        around, before, after = A.contexts(data, starts[text], ends[text], at + starts[text])
        lead, rest = A.leading_bytes(data, at + starts[text])
        doc = np.array([rows["doc_id"][k] for k in some], np.int64)[text]
        return _dealt(_buckets(splitters, lead, rest),
                      dict(zip(names, (around, before, after, doc, at.astype(np.uint32)))))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_runs(batches, ["bucket"]):
            doc, at = _read(table, "doc", np.int64), _read(table, "at", np.uint32)
            masks = A.repeated_windows(_read(table, "around", np.uint8, A.BEFORE + A.WINDOW),
                                       _read(table, "before", np.uint8), _read(table, "after", np.uint8), doc)
            rows = np.flatnonzero(masks)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[rows]), pa.array(at[rows].astype(np.int32)), pa.array(masks[rows])],
                names=["doc_id", "at", "mask"])

    around = map_slices(texts.join(places, "doc_id", "left"), surroundings,
                        _blobs(["around", "before", "after", "doc", "at"]), *SLICE)
    repeats = by_bucket(around).mapInArrow(compared, "doc_id long, at int, mask long")
    if len(frequent):
        repeats = repeats.unionByName(_frequent_repeats(texts.where("doc_id is not null"), frequent))
    return (repeats.groupBy("doc_id").agg(F.collect_list(F.struct("at", "mask")).alias("repeats")))


def cut_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each document: doc_id, n_bytes, n_removed, n_spans and ``kept``, the remaining bytes.

    A byte goes if a 50-byte string over it also starts in a document with a smaller id, judged on the texts as
    they come. A null text is empty. A row with a null id stays whole and removes nothing elsewhere.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    digests = written(texts.where("doc_id is not null").select("doc_id", digest.alias("digest")), "document-digests")
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = (digests.join(firsts, "digest").where("doc_id > first_id").select("doc_id", F.lit(True).alias("is_copy"))
              .distinct())
    known = repeated_passages(texts, firsts.select(F.col("first_id").alias("doc_id"))).join(copies, "doc_id", "full")
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
                           T.StructField("kept", T.BinaryType())])

    def cut(rows: dict[str, list]) -> dict:
        out: dict[str, list] = {name: [] for name in schema.names}
        for doc, text, repeats, is_copy in zip(*(rows[c] for c in ("doc_id", "text", "repeats", "is_copy"))):
            data = np.frombuffer((text or "").encode(), np.uint8)
            gone = np.full(len(data), bool(is_copy) and len(data) >= A.WINDOW)
            if repeats and not is_copy:
                gone = A.covered(len(data), np.array([r["at"] for r in repeats]), np.array([r["mask"] for r in repeats]))
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            for name, value in zip(out, (doc, len(data), int(gone.sum()), spans, data[~gone].tobytes())):
                out[name].append(value)
        return out

    return map_slices(texts.join(known, "doc_id", "left"), cut, schema)


def repeat_report(docs: DataFrame) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    return cut_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                    F.sha2("kept", 256).alias("kept_sha256"))
