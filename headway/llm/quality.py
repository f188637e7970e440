"""Document quality by co-training two classifiers on separate views.

One classifier sees the content (how words are written and repeat), the other
what a crawler notes about a page (source, language, size, lines, how well it
compresses). In each round, either scores all unlabelled documents and gives its
most confident guesses to the other as training rows. The calibrated scores of
both are then combined.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.arrow import map_slices
from headway.llm.labels import labelled_sample
from headway.llm.storage import written

SYMBOLS = re.compile(r"[^\w\s]{2,}(?=\s|$)")
MARKUP = re.compile(r"[|<>{}\[\]$%&*#=~^\\]")
CAPITALS = re.compile(r"(?<!\w)[^\W\d_a-zß-öø-ÿ]{2,}(?!\w)")
SLOTS = 8


def content_view(text: str) -> list[float]:
    """How the words of a text are written and how often they and their pairs repeat."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * 8 + [1.0]
    distinct = len(set(words))
    pairs = len(set(zip(words, words[1:])))
    repeats = sum(map(str.__eq__, words, words[1:]))
    letters = sum(map(len, words))
    return [len(SYMBOLS.findall(text)) / n, len(CAPITALS.findall(text)) / n, distinct / n, pairs / max(1, n - 1),
            repeats / n, letters / n / 10, text.count(" | ") / n, math.log1p(n) / 10, 0.0]


def metadata_view(text: str, source: str | None, lang: str | None) -> list[float]:
    """What a crawler notes about a page without reading it."""
    data = text.encode()
    lines = text.count("\n") + 1
    size = max(1, len(data))
    out = [math.log1p(len(data)) / 10, math.log1p(lines) / 5, math.log1p(size / lines) / 10,
           min(2.0, len(zlib.compress(data, 1)) / size), 20 * len(MARKUP.findall(text)) / size, len(data) / max(1, len(text))]
    slots = [0.0] * (2 * SLOTS)
    slots[zlib.crc32((source or "").encode()) % SLOTS] = 1.0
    slots[SLOTS + zlib.crc32((lang or "").encode()) % SLOTS] = 1.0
    return out + slots


@dataclass
class Linear:
    """Logistic regression over standardised features and their squares."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @staticmethod
    def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 15) -> Linear:
        x = np.hstack([x, x ** 2])
        out = Linear(x.mean(0), x.std(0) + 1e-6, np.zeros(x.shape[1] + 1))
        z = np.hstack([np.clip((x - out.mean) / out.scale, -8, 8), np.ones((len(x), 1))])
        # Both kinds of document weigh the same.
        weight = np.where(y > 0, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
        for _ in range(steps):
            p = 1 / (1 + np.exp(-z @ out.weights))
            slope = z.T @ (weight * (p - y)) + ridge * out.weights
            curve = (z * (weight * (p * (1 - p) + 1e-6))[:, None]).T @ z + ridge * np.eye(z.shape[1])
            step = np.linalg.solve(curve, slope)
            out.weights = out.weights - step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
        return out

    def logit(self, x: np.ndarray) -> np.ndarray:
        x = np.hstack([x, x ** 2])
        return np.clip((x - self.mean) / self.scale, -8, 8) @ self.weights[:-1] + self.weights[-1]


@dataclass
class QualityModel:
    """Both views' classifiers and the calibrated combination of their scores."""

    content: Linear
    metadata: Linear
    combined: np.ndarray

    def scores(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Columns: combined, content and metadata score."""
        a, b = np.clip(self.content.logit(content), -12, 12), np.clip(self.metadata.logit(metadata), -12, 12)
        both = np.column_stack([a, b, np.ones(len(a))]) @ self.combined
        return 1 / (1 + np.exp(-np.column_stack([both, a, b])))


def _calibrate(logits: np.ndarray, y: np.ndarray, steps: int = 25) -> np.ndarray:
    """Weights that turn the two views' logits (and a constant) into a calibrated one."""
    z, w = np.column_stack([logits, np.ones(len(y))]), np.array([0.5, 0.5, 0.0])
    prior = w.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        curve = (z * (p * (1 - p))[:, None]).T @ z + np.eye(3)
        w = w - np.linalg.solve(curve, z.T @ (p - y) + (w - prior))
    return w


def co_train(content: np.ndarray, metadata: np.ndarray, labels: np.ndarray, most_confident: Callable,
             rounds: int = 4, passed: int = 1000) -> QualityModel | None:
    """Fit both views on labelled rows (1: good, 0: poor) and what each learns from the other's best guesses.

    ``most_confident(models, n)`` returns for each view the content, metadata and guessed labels of the ``n`` documents
    of a kind that the other view's model is surest about. Every round replaces the guesses by newer and more ones.
    Every fifth labelled row only calibrates. Returns None if the rest has no row of one kind.
    """
    calibrating = np.arange(len(labels)) % 5 == 0
    own = [content[~calibrating], metadata[~calibrating], labels[~calibrating]]
    if len(np.unique(own[2])) < 2:
        return None
    models = [Linear.fit(view, own[2]) for view in own[:2]]
    for turn in range(1, rounds + 1):
        guessed = most_confident(models, turn * passed)
        models = [Linear.fit(np.concatenate([own[k], guessed[k][k]]), np.concatenate([own[2], guessed[k][2]]))
                  for k in (0, 1)]
    logits = np.column_stack([np.clip(m.logit(v[calibrating]), -12, 12) for m, v in zip(models, (content, metadata))])
    return QualityModel(*models, _calibrate(logits, labels[calibrating]))


def _views(rows: dict[str, list]) -> tuple[list[list[float]], list[list[float]]]:
    empty = [None] * len(rows["text"])
    texts = [t or "" for t in rows["text"]]
    return ([content_view(t) for t in texts],
            [metadata_view(*r) for r in zip(texts, rows.get("source", empty), rows.get("lang", empty))])


def view_table(docs: DataFrame) -> DataFrame:
    """``doc_id`` and both views of every document, stored: they are read in each round."""
    numbers = T.ArrayType(T.DoubleType())
    schema = T.StructType([docs.schema["doc_id"], T.StructField("content", numbers), T.StructField("metadata", numbers)])

    def work(rows: dict[str, list]) -> dict:
        return {"doc_id": rows["doc_id"], **dict(zip(("content", "metadata"), _views(rows)))}

    columns = [c for c in ("doc_id", "text", "source", "lang") if c in docs.columns]
    return written(map_slices(docs.select(*columns), work, schema), "quality-views")


def confident_guesses(unlabelled: DataFrame, models: list[Linear], n: int, least: float = 0.95) -> list[tuple]:
    """For each view, the ``n`` good and ``n`` poor documents that the other view's model is surest about.

    All ``unlabelled`` documents are scored, and those that reach ``least`` compete. Equally sure ones (to a
    hundredth) are taken by a hash of their ids.
    """
    schema = T.StructType([*unlabelled.schema.fields, T.StructField("view", T.IntegerType()),
                           T.StructField("guess", T.DoubleType()), T.StructField("sure", T.DoubleType())])

    def guess(rows: dict[str, list]) -> dict:
        out: dict[str, list] = {name: [] for name in schema.names}
        for k, name in enumerate(("content", "metadata")):
            p = 1 / (1 + np.exp(-np.clip(models[k].logit(np.array(rows[name])), -30, 30)))
            sure = np.maximum(p, 1 - p)
            for i in np.flatnonzero(sure >= least).tolist():
                found = (rows["doc_id"][i], rows["content"][i], rows["metadata"][i], 1 - k, float(p[i] > 0.5), round(sure[i], 2))
                for column, value in zip(out.values(), found):
                    column.append(value)
        return out

    kind = Window.partitionBy("view", "guess").orderBy(F.col("sure").desc(), F.xxhash64("doc_id"), "doc_id")
    best = map_slices(unlabelled, guess, schema).withColumn("place", F.row_number().over(kind)).where(F.col("place") <= n)
    rows = best.orderBy("view", "guess", "place").collect()

    def matrix(found: list, name: str, model: Linear) -> np.ndarray:
        return np.array([r[name] for r in found], float).reshape(len(found), len(model.mean) // 2)

    given = [[r for r in rows if r.view == k] for k in (0, 1)]
    return [(matrix(g, "content", models[0]), matrix(g, "metadata", models[1]), np.array([r.guess for r in g]))
            for g in given]


def train_quality(views: DataFrame, labels: DataFrame, most_labelled: int = 20_000, seed: int = 5) -> QualityModel | None:
    """Fit on at most ``most_labelled`` labelled documents, chosen by a hash of their ids, and all others.

    ``views`` is the documents' ``view_table``.
    """
    rows = labelled_sample(views, labels, "quality", most_labelled, seed, ("content", "metadata")).toPandas().sort_values(["doc_id", "label"])
    if rows.empty:
        return None
    # In an order without pattern, so that the rows which only calibrate are like the others.
    rows = rows.sample(frac=1, random_state=seed)
    unlabelled = written(views.where("doc_id is not null").join(labels.select("doc_id"), "doc_id", "left_anti"),
                         "unlabelled-views")
    return co_train(*(np.array(rows[c].tolist(), float) for c in ("content", "metadata", "label")),
                    lambda models, n: confident_guesses(unlabelled, models, n))


def _scored(rows: dict[str, list], model: QualityModel | None, views: Callable) -> np.ndarray:
    """Columns: combined, content and metadata score. Without a model, every score is 1."""
    return np.ones((len(rows["doc_id"]), 3)) if model is None else model.scores(*map(np.array, views(rows)))


def quality_scores(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The scores of every document, from 0 to 1, and whether it is good enough to keep (``least`` or more).

    A null text counts as empty. When no poor or no good documents are labelled, every score is 1.
    """
    views = view_table(docs)
    model = train_quality(views, labels)
    names = ("quality_score", "quality_content", "quality_metadata")
    schema = T.StructType([docs.schema["doc_id"], *[T.StructField(n, T.DoubleType()) for n in names]])

    def work(rows: dict[str, list]) -> dict:
        return {"doc_id": rows["doc_id"],
                **dict(zip(names, _scored(rows, model, lambda r: (r["content"], r["metadata"])).T))}

    return map_slices(views, work, schema).withColumn("kept", F.col("quality_score") >= least)


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that score ``least`` or more, with their own columns, whatever these are called."""
    model = train_quality(view_table(docs), labels)

    def work(rows: dict[str, list]) -> dict:
        good = np.flatnonzero(_scored(rows, model, _views)[:, 0] >= least).tolist()
        return {name: [values[i] for i in good] for name, values in rows.items()}

    return map_slices(docs, work, docs.schema)
