"""Secrets in documents: known forms, and strings that pass for random characters.

Known forms are assignments to names such as ``password``, access key ids and
long hexadecimal strings. Other long tokens go through a battery of randomness
tests for the alphabet they seem to be encoded in: chi-squared for evenly used
characters, runs above and below the middle of the alphabet, and correlation of
neighbours. Random-looking tokens are accepted under a false-discovery rate that
is controlled over the whole corpus, separately for each band of lengths.
"""

from __future__ import annotations

import math
import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.arrow import map_slices
from headway.llm.storage import written

KINDS = ["assign", "access", "hex", "random"]

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_HINTS = ("password", "passwd", "secret", "token", "key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
# A "=" before a token, or between a name and its value, is no part of it; one or two at the end are padding.
LONG_TOKEN = re.compile(
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?:={1,2}(?![A-Za-z0-9+/_=-])|(?![A-Za-z0-9+/_-]))")
PLAIN_WORD = re.compile(r"[A-Z]?[a-z]+(?:[-_/][A-Za-z]?[a-z]*)*|[A-Z_/+-]+|[0-9_/+=-]+")

# Alphabets in the order of their values, and how unevenly ordinary text uses them: the chance that two of its
# characters are the same.
ALPHABETS = [
    (re.compile(r"[0-9a-f]+"), "0123456789abcdef", 0.12),
    (re.compile(r"[0-9A-F]+"), "0123456789ABCDEF", 0.12),
    (re.compile(r"[A-Z2-7]+"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.065),
    (re.compile(r"[A-Za-z0-9]+"), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", 0.055),
    (re.compile(r"[A-Za-z0-9_-]+"), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", 0.055),
    (re.compile(r"[A-Za-z0-9+/_-]+"), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", 0.055),
]
LENGTH_BANDS = [20, 28, 40, 64]
MAX_Z = 3.0
P_STEPS = 10  # steps of the p-value histogram for each power of ten

SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("kind", T.IntegerType()),
                     T.StructField("end", T.LongType())])
TESTED = T.StructType([*SPAN.fields, T.StructField("band", T.IntegerType()), T.StructField("step", T.IntegerType())])


def text_p_value(token: str) -> float:
    """How likely ordinary text would use its characters as evenly as ``token`` does.

    1 if the token's runs or the correlation of its neighbours are not those of random characters.
    """
    token = token.rstrip("=")
    alphabet, same = next((a, s) for form, a, s in ALPHABETS if form.fullmatch(token))
    n, k = len(token), len(alphabet)
    values = np.array([alphabet.index(c) for c in token], float)
    high = values >= k / 2
    n_high, n_low = int(high.sum()), int(n - high.sum())
    if not n_high or not n_low or values.std() == 0:
        return 1.0
    runs = 1 + int((high[1:] != high[:-1]).sum())
    mean = 1 + 2 * n_high * n_low / n
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    z_runs = (runs - mean) / spread
    centred = values - values.mean()
    z_serial = math.sqrt(n) * float((centred[1:] * centred[:-1]).sum() / (centred ** 2).sum())
    if abs(z_runs) > MAX_Z or abs(z_serial) > MAX_Z:
        return 1.0
    counts = np.unique(values, return_counts=True)[1]
    chi2 = float((counts ** 2).sum()) * k / n - n
    expected = (k - 1) + (n - 1) * (k * same - 1)
    deviation = k * math.sqrt(2 * same * (1 - same) + 4 * (n - 1) * same ** 2 / k)
    return 0.5 * math.erfc((expected - chi2) / deviation / math.sqrt(2))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret of a known form, in the order of starts and kinds."""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def tested_spans(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """(start, kind, end, length band, p-value step) of long tokens outside the known secrets."""
    out = []
    for m in LONG_TOKEN.finditer(text):
        if PLAIN_WORD.fullmatch(m[0]) or any(s < m.end() and m.start() < e for s, _, e in known):
            continue
        band = sum(len(m[0]) >= b for b in LENGTH_BANDS)
        step = int(-P_STEPS * math.log10(max(text_p_value(m[0]), 1e-30)))
        out.append((m.start(), 3, m.end(), band, step))
    return out


def accepted_steps(counts: list[tuple[int, int, int]], rate: float) -> dict[int, int]:
    """For each length band the smallest p-value step that keeps the false-discovery rate (Benjamini-Hochberg)."""
    least = {}
    for band in {b for b, _, _ in counts}:
        steps = sorted(((s, n) for b, s, n in counts if b == band), reverse=True)
        total, found = sum(n for _, n in steps), 0
        for step, n in steps:
            found += n
            if total * 10 ** (-step / P_STEPS) <= rate * found:
                least[band] = step
    return least


def _labels(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 false_discovery_rate: float = 0.01) -> DataFrame:
    """The secrets in each whole text of ``docs``, one row per input row.

    Returns ``doc_id``, ``known`` and ``spans``: arrays of (start, kind, end) in
    code points, by start. ``spans`` adds the random-looking tokens. A null or
    empty text has none. The corpus-wide control collects one count per length
    band and p-value step, however large the corpus is.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType),
                           T.StructField("known", T.ArrayType(SPAN)), T.StructField("tested", T.ArrayType(TESTED))])

    def work(rows: dict[str, list]) -> dict:
        known = [known_spans(t or "") for t in rows["text"]]
        tested = [tested_spans(t or "", k) for t, k in zip(rows["text"], known)]
        names, more = [f.name for f in SPAN], [f.name for f in TESTED]
        return {"doc_id": rows["doc_id"], "known": [[dict(zip(names, s)) for s in k] for k in known],
                "tested": [[dict(zip(more, s)) for s in t] for t in tested]}

    scanned = written(map_slices(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), work, schema), "secret-spans")
    counts = (scanned.select(F.explode("tested").alias("t")).groupBy("t.band", "t.step").count().collect())
    least = accepted_steps([tuple(r) for r in counts], false_discovery_rate)
    never = P_STEPS * 100
    limits = F.array(*[F.lit(least.get(band, never)) for band in range(len(LENGTH_BANDS) + 1)])
    accepted = F.transform(F.filter("tested", lambda t: t["step"] >= F.get(limits, t["band"])),
                           lambda t: F.struct(t["start"].alias("start"), t["kind"].alias("kind"), t["end"].alias("end")))
    return scanned.select("doc_id", "known", F.array_sort(F.concat("known", accepted)).alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts by kind, the spans as text and a digest of the known ones, for each document."""
    n = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return find_secrets(docs).select(
        "doc_id", n("assign").alias("n_assign"), n("access").alias("n_access"), n("hex").alias("n_hex"),
        F.sha2(_labels(F.col("known")), 256).alias("base_sha256"), _labels(F.col("spans")).alias("spans"))
