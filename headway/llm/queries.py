"""Named jobs over the corpus tables: each takes a session and the folder that holds them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import (byte_bpe, exact_dedup, line_dedup, mixing, near_dedup, nearest, packing, quality, secret_scan,
                         suffix_dedup, toxicity, whitening)

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, and which are good enough to keep."""
    return quality.quality_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, directly or over others."""
    return near_dedup.near_copies(_table(spark, tables_dir, "documents"), percent=85, words=3)


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and random-looking tokens in all documents."""
    return secret_scan.secret_report(_table(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return toxicity.score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def tokenised_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of all documents' tokens and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    encoded = byte_bpe.encode(_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", byte_bpe.count_tokens().alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each document repeat passages of earlier ones, and a digest of what is left."""
    return line_dedup.line_report(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors for every vector whose id is divisible by 20."""
    return nearest.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document lie in passages of 50 bytes or more that a smaller document has too."""
    return suffix_dedup.repeat_report(_table(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix by source weights takes from each document."""
    return mixing.words_taken(_table(spark, tables_dir, "documents"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts, white space aside."""
    return exact_dedup.copy_groups(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Training sequences of up to 4096 tokens from all documents, each with the corpus's mix of sources."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    return packing.packing_report(_table(spark, tables_dir, "documents"), tokenizer)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four strongest whitened components of every vector."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings"))
