"""Exact de-duplication of texts with a separate path for very frequent texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.storage import written

SPACES = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                frequent: int = 1000) -> DataFrame:
    """For each row of ``docs``, the group of equal texts it is in and whether it stays.

    Texts are equal if their normalised forms have the same SHA-256. Of each
    group the row with the smallest id stays (a null id counts as largest; of
    rows that repeat an id, one stays). A Misra-Gries style summary finds up to
    ``frequent`` digests that may be common. Their exact sizes and winners are
    counted with map-side combining and broadcast, so that all losers of large
    groups are settled where they are read. Only the winners and the rows of
    infrequent digests are shuffled. Nothing is dropped: the result has one row
    per input row, with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    rows = written(docs.select(
        F.col(id_col).alias("doc_id"), F.unhex(F.sha2(normalised(F.col(text_col)), 256)).alias("digest")),
        "text-digests")
    short = F.xxhash64("digest")
    suspects = rows.select(F.explode(F.expr(
        f"approx_top_k(xxhash64(digest), {frequent}, {10 * frequent})")).alias("top")).select(
        F.col("top.item").alias("short"))
    winners = (rows.withColumn("short", short).join(F.broadcast(suspects), "short", "left_semi")
               .groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
               .where("copies > 1"))
    # At most ``frequent`` digests, or a few more where 64-bit hashes collide.
    marked = rows.join(F.broadcast(winners), "digest", "left")
    is_loser = F.col("first_id").isNotNull() & F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(True))
    losers = marked.where(is_loser).select(
        "doc_id", F.col("first_id").alias("keep_id"), F.col("copies").alias("group_size"),
        F.lit(False).alias("kept"), "digest")
    group = Window.partitionBy("digest")
    rest = marked.where(~is_loser).select(
        "doc_id", F.min("doc_id").over(group).alias("keep_id"),
        F.coalesce("copies", F.count("*").over(group)).alias("group_size"),
        (F.row_number().over(group.orderBy(F.col("doc_id").asc_nulls_last())) == 1).alias("kept"), "digest")
    return losers.unionByName(rest).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
