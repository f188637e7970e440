"""From raw documents to training tokens: filter, de-duplicate, mix and encode.

Each stage takes the session, the documents that the stage before kept, and the
folder of the corpus tables. All but the last return documents with the columns
they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import byte_bpe, line_dedup, mixing, near_dedup, quality
from headway.llm.queries import RANKS_FILE
from headway.llm.storage import written


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the co-trained quality classifier rejects."""
    return quality.keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of several lines that an earlier document has already."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_dedup.drop_near_copies(docs, percent=80, words=5)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take words from each source by its weight."""
    return mixing.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts, and note whether the tokens decode to the text's bytes."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    texts = docs.select("doc_id", "source", "lang", "text")
    return byte_bpe.decode(byte_bpe.encode(texts, ranks), ranks).select(
        "doc_id", "source", "lang", byte_bpe.count_tokens().alias("n_tokens"), "token_ids",
        (F.encode(F.coalesce("text", F.lit("")), "UTF-8") == F.col("decoded")).alias("intact"))


STAGES = [
    ("keep good documents", keep_good_documents),
    ("drop repeated passages", drop_repeated_passages),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("encode tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
