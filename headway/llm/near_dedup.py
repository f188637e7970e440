"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Documents with equal sets of shingles are first joined to one representative.
Representatives that agree in a band of minima are compared by the bit counts of
their packed signatures. Those that may be similar form loose clusters, within
which every pair is compared exactly, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.arrow import map_slices, whole_runs
from headway.llm.components import components
from headway.llm.shingles import (POSITIONS, band_keys, common_counts, estimated_similarity, linked_to, minima,
                                  packed_bits, set_key, shingle_set)
from headway.llm.storage import written

MARGIN = 0.16
BUCKET_ROWS = 1500
BLOCK_ROWS = 1000
BLOCK_SHINGLES = 2_000_000


def band_rows(similarity: float, missed: float = 1e-5) -> int:
    """The most minima per band with which a pair at ``similarity`` is missed with a chance of at most ``missed``."""
    fits = [r for r in range(1, 17) if (1 - similarity ** r) ** (POSITIONS // r) <= missed]
    return max(fits, default=1)


def _bounds(table: pa.Table, keys: list[str]) -> list[tuple[int, int]]:
    """Start and end of each run of two rows or more."""
    columns = [table.column(k).to_numpy() for k in keys]
    changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
    edges = np.concatenate([[0], changes, [table.num_rows]])
    many = np.diff(edges) > 1
    return list(zip(edges[:-1][many].tolist(), edges[1:][many].tolist()))


EDGES = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _edges(a: list[np.ndarray], b: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (a, b)],
                                      schema=EDGES)


def _maybe_similar(least: float):
    """Link the rows of each band bucket whose signatures suggest a similarity of ``least``; one link a row at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, too_long in whole_runs(batches, ["band"], BUCKET_ROWS):
            ids = table.column("id").to_numpy()
            if too_long:
                # No comparison here: the exact one follows for all of them.
                yield _edges([ids[1:]], [np.full(len(ids) - 1, ids[0])])
                continue
            a, b = [], []
            bounds = _bounds(table, ["band"])
            bits = table.column("bits").to_pylist() if bounds else []
            for start, end in bounds:
                signatures = np.frombuffer(b"".join(bits[start:end]), np.uint64).reshape(end - start, -1)
                found = linked_to(estimated_similarity(signatures[:, None], signatures[None]) >= least)
                moved = found != np.arange(len(found))
                a.append(ids[start:end][moved])
                b.append(ids[start:end][found[moved]])
            yield _edges(a, b)
    return run


def _similar(percent: int):
    """Link the documents of each block whose full sets are similar enough; one link a document at most."""
    keys = ["cluster", "i", "j"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_runs(batches, keys):
            ids = table.column("id").to_numpy()
            a, b = [], []
            for start, end in _bounds(table, keys):
                sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").slice(start, end - start).to_pylist()]
                sizes, common = np.array([len(s) for s in sets]), common_counts(sets)
                union = sizes[:, None] + sizes[None] - common
                found = linked_to(100 * common >= percent * union)
                moved = found != np.arange(len(found))
                a.append(ids[start:end][moved])
                b.append(ids[start:end][found[moved]])
            yield _edges(a, b)
    return run


def near_copies(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """The group of near copies of each row of ``docs``: doc_id, n_shingles, component_id and kept.

    Two documents are linked if their sets of ``words``-word shingles share at least ``percent`` per cent of
    their union. ``component_id`` is the smallest id reachable over links, and the document that has it is kept.
    A null or empty text is linked with nothing. Texts under the same id count as one document; a row with a
    null id is kept only if no other row has the same set.
    """
    least = percent / 100
    rows_per_band = band_rows(least)
    schema = T.StructType([
        T.StructField("doc_id", T.LongType()), T.StructField("n_shingles", T.LongType()),
        T.StructField("key1", T.LongType()), T.StructField("key2", T.LongType()),
        T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("bits", T.BinaryType())])

    def sign(rows: dict[str, list]) -> dict:
        out: dict[str, list] = {c: [] for c in schema.names}
        out["doc_id"] = rows["doc_id"]
        for text in rows["text"]:
            shingles = shingle_set(text, words)
            low = minima(shingles)
            for name, value in zip(schema.names[1:], (len(shingles), *set_key(shingles), band_keys(low, rows_per_band),
                                                      packed_bits(low))):
                out[name].append(value)
        return out

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = written(map_slices(texts, sign, schema), "signatures")
    same_set = ["n_shingles", "key1", "key2"]
    sets = written(signed.where("n_shingles > 0").groupBy(*same_set)
                   .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("bits").alias("bits")),
                   "shingle-sets")
    known = sets.where("id is not null")
    buckets = (known.select("id", F.explode("bands").alias("band"), "bits")
               .repartition("band").sortWithinPartitions("band", "id"))
    loose = components(buckets.mapInArrow(_maybe_similar(least - MARGIN), "a long, b long"))

    members = loose.join(known.groupBy("id").agg(F.sum("n_shingles").alias("n")), F.col("node") == F.col("id"))
    blocks = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = (members.select("id", F.col("component").alias("cluster")).join(
        blocks.withColumnRenamed("component", "cluster"), "cluster")
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")))

    def full_sets(rows: dict[str, list]) -> dict:
        return {**rows, "shingles": [shingle_set(t, words).tobytes() for t in rows["text"]]}

    kinds = T.StructType([T.StructField("id", T.LongType()), T.StructField("cluster", T.LongType()),
                          T.StructField("blocks", T.IntegerType()), T.StructField("own", T.IntegerType()),
                          T.StructField("shingles", T.BinaryType())])
    full = map_slices(placed.join(texts.withColumnRenamed("doc_id", "id"), "id"), full_sets, kinds)
    # Each document meets the others of its cluster in one task per pair of blocks.
    paired = full.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "shingles")
    compared = (paired.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j", "id")
                .mapInArrow(_similar(percent), "a long, b long"))
    groups = components(compared)

    named = sets.select(*same_set, "id").join(groups, F.col("id") == F.col("node"), "left").select(
        *same_set, F.coalesce("component", "id").alias("component_id"))
    return (signed.select("doc_id", *same_set).join(named, same_set, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))


def drop_near_copies(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """``docs`` with one document of each group of near copies, that with the smallest id. Rows with a null id stay."""
    kept = near_copies(docs, percent, words).where("kept or doc_id is null").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
