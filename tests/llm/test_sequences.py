"""Conversation repair, sequence packing and whitening against plain versions, on small made-up tables."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from headway.llm import conversations, packing, whitening

TURNS = "conv_id long, turn long, role string, text string, row_no string"


def every_repair(turns):
    """All edits of a short conversation with up to two inserted turns in a place, and what they cost."""
    rows = [turns[i:i + 2] for i in range(0, len(turns), 2)]
    inserts = [""] + ["".join(p) for n in (1, 2) for p in itertools.product("ua", repeat=n)]
    keep = {".": 0, "t": 5}
    choices = [[("D", "", 2), *([("K", r, keep[f]), ("R", "u", 1 + keep[f]), ("R", "a", 1 + keep[f])] if f in keep else [])]
               for r, f in rows]
    for edits in itertools.product(*choices):
        for added in itertools.product(inserts, repeat=len(rows) + 1):
            roles = added[0] + "".join(e[1] + a for e, a in zip(edits, added[1:]))
            if re.fullmatch("(s?(ua)+)?", roles):
                audit = "I" * len(added[0]) + "".join(e[0] + "I" * len(a) for e, a in zip(edits, added[1:]))
                yield sum(e[2] for e in edits) + 5 * audit.count("I"), audit


def test_repairs_are_the_cheapest_of_all():
    rng = random.Random(1)
    for _ in range(150):
        turns = "".join(rng.choice("suua?a") + rng.choice("..tbd.") for _ in range(rng.randint(0, 3)))
        assert conversations.cheapest_repair(turns) == min(every_repair(turns)), turns
    assert conversations.cheapest_repair("u.") == (2, "D")


def test_long_conversations_settle():
    whole = "s." + "u.a." * 3000
    assert conversations.cheapest_repair(whole) == (0, "K" * 6001)
    assert conversations.cheapest_repair(whole + "u.u.a.")[0] == 2
    assert len(conversations.repaired_order(whole, "K" * 6001)) == 6001


def test_repaired_conversations(spark):
    # All turns here are made up for the test.
    rows = [(1, 1, "assistant", "Fine."), (1, 0, "user", "How are you?"), (1, 3, "user", "And you?"), (1, 4, "user", "So?"),
            (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 1, None, "Yes"), (3, None, "tool", None), (3, None, None, " \t"),
            (4, 5, "system", "Be kind."), (4, 6, "user", "Hello! \n"), (4, 7, "assistant", "long " * 50_000 + "end.")]
    table = spark.createDataFrame([(*r, "other") for r in rows], TURNS)
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 4, 5)], "conv_id long")
    got = {r.conv_id: r for r in conversations.repair_report(table, ids).collect()}
    shown = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in got.items()}
    assert shown == {1: (1, 0, 0, 0, 1, 1, "KKKR"), 2: (0, 0, 1, 1, 2, 6, "DDD"),
                     3: (0, 2, 0, 0, 1, 4, "DD"), 4: (0, 0, 0, 0, 0, 0, "KKK"), 5: (0, 0, 0, 0, 0, 0, "")}
    texts = {1: "user:How are you?\nassistant:Fine.\nuser:And you?\nassistant:So?", 3: "", 5: "",
             4: "system:Be kind.\nuser:Hello! \n\nassistant:" + "long " * 50_000 + "end."}
    for i, text in texts.items():
        assert got[i].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    found, repaired = conversations.repair(table.limit(0))
    assert found.count() == repaired.count() == 0


@pytest.fixture(scope="module")
def tokenizer_path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_remembered_words_have_the_tokens_of_the_whole_text(tokenizer_path):
    codec = packing.WordTokenizer(tokenizer_path, remembered=5, longest=4)
    rng = random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "'s", "\u0301", "12", "!", "\x1c", "\x85", "\u3000", "\t", "\r", "ΣΑΣ", "中", "😀", "É", "e", "The", "WELL"]
    for _ in range(300):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(4)]
        whole = [codec.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in codec.encode(texts)] == whole


def test_words_of_latin_letters_need_only_the_model(tokenizer_path):
    codec = packing.WordTokenizer(tokenizer_path)
    whole, sent = codec.tokenizer, []

    class Recorder:
        def encode(self, word, **options):
            sent.append(word)
            return whole.encode(word, **options)

    codec.tokenizer = Recorder()
    text = "Élan, naïve FAÇADE; (odd) don't stop!... ÿes' élan"
    assert np.frombuffer(*codec.encode([text]), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    assert sent == ["(odd)", "don't"]


def test_packed_sequences_hold_every_token_once(spark, tokenizer_path, monkeypatch):
    from tokenizers import Tokenizer
    monkeypatch.setattr(packing, "PARTITION_SEQUENCES", 4)
    rng = random.Random(2)
    words = "river stone cloud maple candle orbit velvet harbor lantern meadow".split()
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 50, 200, 900]))) for _ in range(150)]
    texts += [None, "", "x" * 20_000, " ".join(words * 3000), texts[0]]
    rows = [(i, t, rng.choice(["a", "a", "a", "b", "c", None]), "other") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, length string").repartition(3)
    got = packing.packing_report(docs, tokenizer_path).toPandas()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t, *_ in rows}
    for doc, pieces in got.sort_values("start").groupby("doc_id"):
        assert np.array_equal(pieces["start"], np.cumsum(pieces["length"]) - pieces["length"])
        assert pieces["length"].sum() == len(ids[doc]) and (pieces["doc_tokens"] == len(ids[doc])).all()
        for start, n, crc in zip(pieces["start"], pieces["length"], pieces["ids_crc32"]):
            assert zlib.crc32(ids[doc][start:start + n].tobytes()) == crc
    assert set(got["doc_id"]) == set(ids)
    source, shares = {i: s for i, _, s, _ in rows}, Counter()
    for i, tokens in ids.items():
        shares[source[i]] += len(tokens) / sum(map(len, ids.values()))
    for _, pieces in got.sort_values("offset").groupby("sequence_id"):
        size = pieces["length"].sum()
        assert np.array_equal(pieces["offset"], np.cumsum(pieces["length"]) - pieces["length"])
        assert size & (size - 1) == 0 and size <= packing.SEQUENCE
    # Up to any place in a partition, a source is at most two parts of a document from its target.
    for _, part in got.assign(part=got["sequence_id"] // 8).sort_values(["sequence_id", "offset"]).groupby("part"):
        for name, share in shares.items():
            own = part["length"].where(part["doc_id"].map(source).isin([name]) if name else part["doc_id"].map(source).isna(), 0)
            assert abs(own.cumsum() - share * part["length"].cumsum()).max() < 2 * packing.PACKET + packing.SEQUENCE
    assert packing.pack(docs.limit(0), tokenizer_path).count() == 0


def test_clustered_eigenvalues_are_told_apart():
    rng = np.random.default_rng(4)
    basis = np.linalg.qr(rng.normal(size=(12, 12)))[0].astype(np.longdouble)
    values = np.array([5, 5 - 1e-9, 5 - 3e-9, 3, 3, 2, 1, 1 - 1e-7, 0.5, 1e-3, 1e-6, 0])
    # Made orthogonal in extended precision, so that the expected vectors are known that well.
    for _ in range(4):
        basis = basis @ (1.5 * np.eye(12, dtype=np.longdouble) - 0.5 * basis.T @ basis)
    a = (basis * values) @ basis.T
    found, vectors = whitening.refined_eigen(a)
    assert np.allclose(found, values, atol=1e-15, rtol=1e-14)
    for k in (0, 1, 2, 5, 6, 7, 8):
        assert abs(abs(float(vectors[:, k] @ basis[:, k])) - 1) < 1e-13


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = [v.tolist() for v in rng.normal(size=(300, 6)) * [3, 2, 1, 1, 1, 0]]
    odd = [None, [], [float("nan")] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("inf")] * 6]
    rows = [(i, v, "other") for i, v in enumerate([*vectors, *vectors[:40], vectors[0], *odd])]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string").repartition(3)).toPandas()
    x = np.floor(np.array([*vectors, *vectors[:40], vectors[0]], np.float32).astype(float) * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, basis = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(x) and (got["n"] == n).all() and got["identity_error"].max() < 1e-9
    for k, rows in got.sort_values("vec_id").groupby("component"):
        expected = (x - sums / n) @ basis[:, -k] / np.sqrt(values[-k])
        assert min(np.abs(rows["whitened"] - s * expected).max() for s in (1, -1)) < 1e-7
        assert np.allclose(rows["explained"], values[-k] / values.sum())
        assert rows["deviation"].tolist() == ((n * x - sums) ** 2).sum(1).tolist()
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten(same).count() == whitening.whiten(same.limit(0)).count() == 0
    two = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.5, 2.0])], "vec_id long, embedding array<float>")
    assert sorted(r.whitened for r in whitening.whiten(two).collect()) == pytest.approx([-1, 1])
