"""Toxicity scores from boosted trees over dense features of the text.

The features are densities of insulting words, their nearness to the second
person, and rates of capitals, punctuation and disguised words. The insults are
a short list plus words and word beginnings that stand out in toxic documents
of the training sample. Isotonic regression calibrates the trees' scores.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.arrow import map_slices
from headway.llm.labels import labelled_sample
from headway.llm.storage import written

INSULTS = frozenset("""
    asshole bastard bitch clown creep cretin degenerate disgusting dumb dumbass fool freak garbage idiot idiotic
    imbecile loser lowlife maggot moron parasite pathetic pig scum stupid trash ugly vermin worthless
    abschaum arschloch depp dummkopf idioten schwachkopf trottel versager
    abruti connard crétin débile imbécile ordure salaud
    basura cabrón escoria estúpido idiota imbécil inútil payaso
""".split())
SECOND_PERSON = frozenset("""
    you your yours yourself du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos
    usted ustedes ti tú tus vosotros vuestro
""".split())

WORD = re.compile(r"\w+")
DISGUISED = re.compile(r"[^\W\d_]+(?:[@$*!#]|\d)[@$*!#\d]*[^\W\d_]+|(?<![^\W_])(?:[^\W\d_][.*_-]){3,}[^\W\d_]?(?![^\W_])")
MARKS = re.compile(r"[!?]")
PUNCTUATION = re.compile(r"[^\w\s]")
CAPITALS = re.compile(r"\b[^\W\d_a-zß-öø-ÿ]{2,}\b")
STEMS = range(3, 8)
NEAR = 5


def word_forms(word: str) -> tuple[str, ...]:
    """The word itself, and its beginnings marked with a star."""
    return (word, *[word[:n] + "*" for n in STEMS if len(word) > n])


class Lexicon:
    """Learnt words, and beginnings of words by their length."""

    def __init__(self, forms: frozenset[str] = frozenset()):
        self.words = {f for f in forms if not f.endswith("*")}
        starts = {f[:-1] for f in forms if f.endswith("*")}
        shortest = {s for s in starts if not any(s[:n] in starts for n in STEMS if n < len(s))}
        self.starts = [(n, found) for n in STEMS if (found := {s for s in shortest if len(s) == n})]

    def places(self, words: list[str]) -> set[int]:
        """Where ``words`` has learnt ones."""
        out = {i for i, w in enumerate(words) if w in self.words} if self.words else set()
        for n, starts in self.starts:
            out.update([i for i, w in enumerate(words) if w[:n] in starts and len(w) > n])
        return out


def features(text: str, learned: Lexicon) -> list[float]:
    words = WORD.findall(text.lower())
    n = max(1, len(words))
    stated = [i for i, w in enumerate(words) if w in INSULTS]
    found = learned.places(words)
    hits = sorted({*stated, *found})
    near = sum(any(w in SECOND_PERSON for w in words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    chars = max(1, len(text))
    return [
        math.log1p(len(stated)), 100 * len(stated) / n, math.log1p(len(found)), 100 * len(found) / n,
        math.log1p(len({words[i] for i in hits})), near / max(1, len(hits)), len(CAPITALS.findall(text)) / n,
        100 * len(MARKS.findall(text)) / chars, 100 * len(PUNCTUATION.findall(text)) / chars,
        100 * len(DISGUISED.findall(text)) / n, math.log1p(len(words)),
    ]


def _with_features(docs: DataFrame, learned: Lexicon, text_col: str, keep: list[str]) -> DataFrame:
    schema = T.StructType([*[docs.schema[c] for c in keep], T.StructField("features", T.ArrayType(T.DoubleType()))])

    def work(rows: dict[str, list]) -> dict:
        return {**rows, "features": [features(t or "", learned) for t in rows["scored_text"]]}

    return map_slices(docs.select(*keep, F.col(text_col).alias("scored_text")), work, schema)


def learn_insults(sample: DataFrame, least_docs: int = 3, least_share: float = 0.02, least_odds: float = 15.0,
                  most: int = 20_000) -> Lexicon:
    """Words and beginnings of words that stand out in the toxic documents of ``sample``.

    Each is in at least ``least_docs`` toxic documents and ``least_share`` of them, and is ``least_odds`` times as
    common there as in the others.
    """
    schema = T.StructType([T.StructField("form", T.StringType()), T.StructField("n", T.LongType())])

    def count(known: frozenset[str] | None):
        def work(rows: dict[str, list]) -> dict:
            seen: Counter = Counter()
            for text in rows["text"]:
                forms = {f for w in set(WORD.findall((text or "").lower())) for f in word_forms(w)}
                seen.update(forms if known is None else forms & known)
            return {"form": list(seen), "n": list(seen.values())}
        return work

    def counted(rows: DataFrame, known: frozenset[str] | None) -> DataFrame:
        return (map_slices(rows.select("text"), count(known), schema)
                .groupBy("form").agg(F.sum("n").alias("n")))

    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return Lexicon()
    least = max(least_docs, least_share * sizes[1.0])
    toxic = {r.form: r.n for r in counted(sample.where("label = 1"), None).where(F.col("n") >= least)
             .orderBy(F.desc("n"), "form").limit(most).collect()}
    clean = {r.form: r.n for r in counted(sample.where("label = 0"), frozenset(toxic)).collect()}
    return Lexicon(frozenset(f for f, n in toxic.items()
                             if n / sizes[1.0] >= least_odds * (clean.get(f, 0) + 0.5) / sizes[0.0]))


def is_held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000, trees: int = 20,
                   depth: int = 3, seed: int = 11) -> DataFrame:
    """A toxicity score from 0 to 1 for every row of ``docs``; null and empty texts get one too.

    Learns from at most ``most_labelled`` labelled documents outside the held-out fifth: two parts in five find
    insults, two fit the trees and one calibrates them. Only the text decides a score. If the labels show only
    one kind of document, every score is that kind's share.
    """
    sample = written(labelled_sample(docs, labels.where(~is_held_out()), "toxic", most_labelled, seed)
                     .select("doc_id", "text", "label",
                             F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(5)).alias("part")), "toxicity-sample")
    learned = learn_insults(sample.where("part < 2"))
    ready = written(_with_features(sample.where("part >= 2"), learned, "text", ["label", "part"])
                    .withColumn("features", array_to_vector("features")), "toxicity-features")
    kinds = {(r.part == 4, r.label): r["count"] for r in ready.groupBy("part", "label").count().collect()}
    scored = _with_features(docs, learned, "text", ["doc_id"]).withColumn("features", array_to_vector("features"))
    out = ["doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")]
    if not all(kinds.get((False, label)) for label in (0.0, 1.0)):
        share = sample.agg(F.avg("label")).first()[0] or 0.0
        return scored.withColumn("score", F.lit(float(share))).select(*out)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=seed, maxBins=64,
                          minInstancesPerNode=2).fit(ready.where("part < 4"))
    raw = vector_to_array("probability")[1].alias("raw")
    scored = model.transform(scored).select("doc_id", raw)
    if all(kinds.get((True, label)) for label in (0.0, 1.0)):
        held = model.transform(ready.where("part = 4")).select("label", raw)
        curve = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(held)
        scored = curve.transform(scored)
    else:
        scored = scored.withColumnRenamed("raw", "score")
    return scored.select(*out)
