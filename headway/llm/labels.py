"""Bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, most: int, seed: int = 11,
                    keep: tuple[str, ...] = ("text", "lang", "source")) -> DataFrame:
    """``doc_id``, ``label`` and those columns of ``keep`` that ``docs`` has, of at most ``most`` labelled documents, chosen by a hash of their ids.

    Repeated labels of a document count by majority; evenly split and null ones are left out.
    """
    votes = (labels.where(F.col(label_col).isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.avg(F.col(label_col).cast("double")).alias("share")).where("share <> 0.5"))
    chosen = (votes.select("doc_id", (F.col("share") > 0.5).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(most))
    columns = ["doc_id", *[c for c in keep if c in docs.columns]]
    return docs.select(*columns).join(F.broadcast(chosen), "doc_id")
