"""The whole corpus pipeline on small made-up documents with odd rows and columns whose names it uses itself."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from headway.llm import anchors, line_dedup
from headway.llm.arrow import whole_runs

CLASHING = ["turn", "removals", "removal_id", "quality_score", "mixed_id", "mixed_ranges", "kept", "size"]
WORDS = "river stone cloud maple candle orbit velvet harbor lantern meadow copper thistle ember willow anchor".split()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents and labels: every fifth is poor, some repeat others, and a passage of three lines is shared."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng, folder = random.Random(6), str(tmp_path_factory.mktemp("corpus"))
    passage = "\n".join(" ".join(rng.choices(WORDS, k=12)) for _ in range(3))
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(60, 120))) for _ in range(200)]
    texts = [t.upper().replace(" ", "!! ") if i % 5 == 0 else f"{t}\n{passage}\nend {i}" if i % 7 == 0 else t
             for i, t in enumerate(texts)]
    texts += [texts[1], texts[2] + " more", None, "", " ".join(WORDS * 3000)]
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumns({c: F.concat(F.lit(f"{c} "), "doc_id") for c in CLASHING})
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 200, 2)], "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet")
    return folder


def test_every_stage_keeps_the_documents_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, left = docs.columns, {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus).cache()
        rows = docs.collect()
        assert docs.columns == columns, name
        assert all(r[c] == f"{c} {r.doc_id}" for r in rows for c in CLASHING), name
        assert all(r.n_chars == len(r.text or "") for r in rows) and {r.doc_id for r in rows} <= left, name
        left = {r.doc_id for r in rows}
        if name == "keep good documents":
            assert not any(i % 5 == 0 for i in left if i < 200) and sum(i < 200 for i in left) > 150
        if name == "drop near copies":
            assert left.isdisjoint({200, 201}) and {1, 2} <= left


def test_the_pipeline_ends_in_tokens(spark, corpus, tmp_path):
    tokens = corpus_pipeline.run(spark, corpus)
    assert tokens.where("n_tokens > 0 and intact").count() == tokens.count() > 100
    for name in ("documents", "labels"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_headings_stay(spark):
    rows = [(i, f"Own text {i}\n\nReferences\n\nOther text {i}") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()} == dict(rows)


def test_anchors_do_not_depend_on_blocks():
    data = np.random.default_rng(1).integers(97, 101, 5000).astype(np.uint8)
    ends = np.array([10, 700, 720, 3000, 5000])
    whole = anchors.anchors(data, ends)
    for block in (64, 333, 4990):
        assert all(np.array_equal(a, b) for a, b in zip(whole, anchors.anchors(data, ends, block)))


def test_long_runs_are_cut_wherever_they_end():
    keys = [1] * 3 + [2] * 25 + [3] * 2 + [4] * 12 + [5]
    batches = [pa.RecordBatch.from_pydict({"k": keys[a:b], "n": list(range(a, b))}) for a, b in ((0, 40), (40, 43))]
    seen = []
    for table, cut in whole_runs(iter(batches), ["k"], 10):
        rows = table.to_pydict()
        assert not cut or len(set(rows["k"])) == 1 and rows["n"][0] == keys.index(rows["k"][0]) and len(rows["n"]) <= 14
        seen += rows["n"]
    assert set(seen) == set(range(43))
