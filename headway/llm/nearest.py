"""Nearest vectors by inner product from sharded neighbour graphs.

Distinct vectors are dealt to shards of bounded size. Each shard gets a directed
graph with robust pruning. A shard stays in its task while the queries stream past
and are beam-searched in blocks. The shards' answers are scored again in double
precision and merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.proximity_graph import beam_search, build_graph, equal_lengths
from headway.llm.storage import written

SHARD_ROWS = 8192
QUERY_ROWS = 512


def usable(vector: Column) -> Column:
    """Whether a vector has components that are all finite and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _distinct(rows: DataFrame, copies: int) -> DataFrame:
    """Distinct vectors with their ``copies`` smallest ids, a key, and their number of components."""
    same = Window.partitionBy("vector").orderBy("id")
    return (rows.withColumn("place", F.row_number().over(same)).where(F.col("place") <= copies)
            .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
            .withColumn("dims", F.size("vector")))


def build_index(rows: DataFrame, copies: int, shard_rows: int) -> DataFrame:
    """One row per shard of at most about ``shard_rows`` distinct vectors of one length, with their graph.

    ``rows`` has ``id`` and ``vector``. Of equal vectors the ``copies`` smallest ids are kept, which is all that
    a search for fewer than ``copies`` neighbours can return.
    """
    points = written(_distinct(rows, copies), "vectors")
    shards = max(1, math.ceil(points.count() / shard_rows))
    dealt = points.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.array(group["vector"].tolist(), np.float64)
        graph, start = build_graph(equal_lengths(vectors))
        ids = group["ids"].tolist()
        return pd.DataFrame({
            "shard": [group["shard"].iat[0]], "dims": [vectors.shape[1]], "start": [start],
            "vectors": [vectors.tobytes()], "graph": [graph.tobytes()],
            "ids": [np.concatenate(ids).astype(np.int64).tobytes()],
            "copies": [np.array([len(i) for i in ids], np.int32).tobytes()]})

    schema = "shard int, dims int, start int, vectors binary, graph binary, ids binary, copies binary"
    return written(dealt.groupBy("shard", "dims").applyInPandas(build, schema), "vector-graphs")


def _search_block(shard, queries: np.ndarray, most: int, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, id and score of up to ``most`` nearest ids for each query."""
    vectors = np.frombuffer(shard.vectors, np.float64).reshape(-1, shard.dims)
    copies = np.frombuffer(shard.copies, np.int32)
    ends = np.cumsum(copies)
    ids = np.frombuffer(shard.ids, np.int64)
    graph = np.frombuffer(shard.graph, np.int32).reshape(len(vectors), -1)
    if len(vectors) <= beam:
        found = np.tile(np.arange(len(vectors)), (len(queries), 1))
    else:
        padded = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
        found = beam_search(equal_lengths(vectors), graph, int(shard.start), padded, beam)
    out = []
    for row, (query, near) in enumerate(zip(queries, found)):
        near = near[near >= 0]
        scores = vectors[near] @ query
        best = np.argsort(-scores, kind="stable")[:most]
        # Further vectors may tie with the last one.
        near, scores = near[scores >= scores[best[-1]]], scores[scores >= scores[best[-1]]]
        every = np.concatenate([ids[ends[i] - copies[i]:ends[i]] for i in near])
        scores = np.repeat(scores, copies[near])
        best = np.lexsort((every, -scores))[:most]
        out.append((np.full(len(best), row), every[best], scores[best]))
    return tuple(map(np.concatenate, zip(*out)))


def nearest(rows: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            beam: int = 160) -> DataFrame:
    """The ``k`` nearest other rows found for each row where ``is_query`` holds: query_id, rank, vec_id, score.

    Nearness is the inner product in double precision; ties go to the smaller id. Vectors that are null, zero,
    or hold null or non-finite components take no part. Only vectors with the same number of components are
    compared. Every other row is indexed. An empty table gives an empty result.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                       F.coalesce(is_query, F.lit(False)).alias("asks")).where(usable(F.col("vector")) & F.col("id").isNotNull())
    index = build_index(rows, k + 1, SHARD_ROWS)
    asking = written(rows.where("asks").select("id", "vector").withColumn("key", F.concat_ws(
        "-", F.xxhash64("vector"), F.xxhash64(F.reverse("vector")))), "query-vectors")
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    # With fewer shards than cores, each is searched in several tasks, for a part of the queries.
    parts = math.ceil(spark.sparkContext.defaultParallelism / shards)
    place = ["shard", "dims", "part"]
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    queries = (asking.groupBy("key").agg(F.first("vector").alias("query"))
               .select("key", "query", F.size("query").alias("dims"), every(shards).alias("shard"))
               .withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int")))
    tasks = (index.withColumn("part", every(parts)).unionByName(queries, allowMissingColumns=True)
             .repartition(shards * parts, *place)
             .sortWithinPartitions(*place, F.col("key").isNotNull()))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, shard = None, None
        for batch in batches:
            for at, rows in batch.groupby(place, sort=False):
                if at != held:
                    # Without a graph first, no vector of this length is in the shard.
                    held, shard = at, next(rows[rows["key"].isna()].itertuples(index=False), None)
                asked = rows[rows["key"].notna()]
                for first in range(0, len(asked) if shard else 0, QUERY_ROWS):
                    block = asked.iloc[first:first + QUERY_ROWS]
                    row, ids, scores = _search_block(shard, np.array(block["query"].tolist(), np.float64), k + 1, beam)
                    yield pd.DataFrame({"key": block["key"].to_numpy(object)[row], "vec_id": ids, "score": scores})

    nearest_first = [F.desc("score"), F.asc("vec_id")]
    found = tasks.mapInPandas(search, "key string, vec_id long, score double")
    best = (found.withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy(*nearest_first)))
            .where(F.col("rank") <= k + 1).drop("rank"))
    answers = asking.select(F.col("id").alias("query_id"), "key").join(best, "key").where("query_id <> vec_id")
    ranked = answers.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*nearest_first)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
