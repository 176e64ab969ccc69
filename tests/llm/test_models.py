"""Learned operators on texts invented for the tests: held-out accuracy and odd rows. The insults are harmless stand-ins."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from parley.llm import language_id, quality_model, secret_scan, toxicity
from tests.llm.conftest import ODD

SYLLABLES = {"x": "ta ki mo ru se na".split(), "y": "sch ung ver lich en ß".split(), "z": "eau ère tion ou é que".split()}


def _word(rng, lang="x"):
    return "".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4)))


def _text(rng, lang="x", n=80):
    return " ".join(_word(rng, lang) for _ in range(n))


def _labelled(spark, rows):
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows)], "doc_id long, label int")
    return docs, labels


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")


def test_quality_model_ranks_unseen_texts(spark, odd):
    rng = random.Random(1)
    rows = [(_text(rng), 1) if i % 2 else (" ".join(w + "%%" for w in _text(rng).split()), 0) for i in range(240)]
    docs, labels = _labelled(spark, rows)
    weights = quality_model.fit(docs, labels.where("doc_id < 160"), "label")
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality_model.score(F.col("text"), weights).alias("s")).collect()}
    assert min(scores[i] for i in range(160, 240) if i % 2) > max(scores[i] for i in range(160, 240) if not i % 2)
    got = odd.select(quality_model.score(F.col("text"), weights).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in got) and got[0].s == got[1].s
    assert not quality_model.fit(docs, labels.limit(0), "label").any()


def test_language_codes_correct_wrong_bits():
    code = language_id.codewords(4)
    assert code.shape == (4, 7) and min((a != b).sum() for i, a in enumerate(code) for b in code[:i]) == 4
    model = {"names": list("abcd"), "code": code, "trust": np.ones(7)}
    for i in range(4):
        wrong = code[i] * 3
        wrong[2] *= -0.5
        assert language_id.decode(wrong[None], model)[0].argmax() == i


def test_language_of_unseen_texts(spark, odd):
    rng = random.Random(2)
    rows = [(i, _text(rng, "xyz"[i % 3], 30), "xyz"[i % 3]) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 150"))
    got = docs.where("doc_id >= 150").select("lang", language_id.predict(F.col("text"), model).alias("p")).collect()
    assert sum(r.lang == r.p.lang_pred for r in got) >= 88
    told = [r.p.lang_pred for r in odd.select(language_id.predict(F.col("text"), model).alias("p")).collect()]
    assert told[:4] == ["und"] * 4 and set(told[4:]) <= set("xyz")
    assert language_id.fit(docs.limit(0)) is None
    assert {r.p.lang_pred for r in docs.select(language_id.predict(F.col("text"), None).alias("p")).collect()} == {"und"}
    alone = language_id.fit(docs.where("lang = 'x'"))
    assert docs.limit(1).select(language_id.predict(F.col("text"), alone).alias("p")).first().p.lang_pred == "x"


def test_every_language_can_be_told(spark, monkeypatch):
    rng = random.Random(6)
    words = {f"l{i}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(6)] for i in range(230)}
    rows = [(n, " ".join(rng.choices(words[lang], k=40)), lang) for n, lang in enumerate(list(words) * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs)
    assert set(model["names"]) == set(words)
    got = docs.select("lang", language_id.predict(F.col("text"), model).alias("p")).collect()
    assert {r.lang for r in got if r.lang == r.p.lang_pred} == set(words)
    monkeypatch.setattr(language_id, "TRAINING_DOCS", 230)
    assert set(language_id.fit(docs)["names"]) == set(words)


def test_toxicity_sees_through_inserted_letters(spark, odd):
    rng = random.Random(3)
    bad = ["blorgwit", "dunfpaz", "glimphod"]
    rows = []
    for i in range(400):
        words = _text(rng, "xyz"[i % 3]).split()
        if i % 4 == 0:
            words[rng.randrange(80)] = rng.choice(bad)
        rows.append((" ".join(words), int(i % 4 == 0)))
    docs, labels = _labelled(spark, rows)
    model = toxicity.fit(docs, labels.where("doc_id < 300"), "label")
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.score(F.col("text"), model).alias("s")).collect()}
    assert min(scores[i] for i in range(300, 400, 4)) > max(scores[i] for i in range(300, 400) if i % 4)
    disguised = spark.createDataFrame([(f"{_text(rng)} {w}",) for w in ("blorgXwit", "d.u.n.f.p.a.z", "g l i m p h o d")], "text string")
    usual = float(np.quantile([scores[i] for i in range(400) if i % 4], 0.95))
    assert all(r.s > usual for r in disguised.select(toxicity.score(F.col("text"), model).alias("s")).collect())
    assert all(0 <= r.s <= 1 for r in odd.select(toxicity.score(F.col("text"), model).alias("s")).collect())
    assert toxicity.fit(docs, labels.where("label = 0"), "label") is None


def test_toxicity_sees_through_several_inserted_letters():
    rng = random.Random(5)
    clean = sorted(toxicity.words_of(" ".join(_text(rng, lang, 2000) for lang in "xyz")))
    rng.shuffle(clean)
    bad = [b"blorgwit", b"dunfpaz", b"glimphod", b"idiot"]
    table, _ = toxicity.train(dict.fromkeys(bad, 50), clean)
    disguised = [b"bloxxrgwit", b"blxorxgwxit", b"duxnfxpaz", b"dunxxxfpaz", b"glixxmphxod", b"idxxiot", b"ixdxixoxt"]
    assert toxicity.margins(disguised, table).min() > np.quantile(toxicity.margins(clean, table), 0.99)
    letters = [set(toxicity.subsequences([w])[1].tolist()) for w in (b"idiot", b"idxxiot", b"ixdxixoxt", b"ixxdxxixxoxxt")]
    assert all(letters[0] & other for other in letters[1:])


def test_secrets_of_known_and_unknown_form(spark):
    # All credentials here are made up for the test.
    rng = random.Random(4)
    draw = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    hexes = [draw("0123456789abcdef", 32) for _ in range(200)]
    keys = ["AKIA" + draw("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 16) for _ in range(200)]
    texts = [f"{_text(rng)} {h} {k}" for h, k in zip(hexes, keys)]
    train = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ratio = secret_scan.fit(secret_scan.labelled_strings(train))
    unknown = "Q7ZK3XW9M2VJ6TRB5YHN4PQ8"
    cases = {
        "é token: password: 'abcdefghijkl'": "",  # the first match ends before the second could begin
        "é PASSWORD = \"abc-def.ghi/1\" x": "assign:2:27",
        "AKIA234 AKIAABCDEFGHIJKLMN": "access:8:26",
        "0123456789abcdef0 0123": "hex:0:17",
        f"key {unknown} end": f"random:4:{4 + len(unknown)}",
        "takimorusenatakimorusena": "",
    }
    docs = spark.createDataFrame(list(enumerate([*cases, *ODD])), "doc_id long, text string")
    found = secret_scan.scan(docs, ratio).select("doc_id", secret_scan.describe(F.concat("known", "added")).alias("s"))
    got = {r.doc_id: r.s for r in found.collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
    assert all(got[i + len(cases)] == "" for i in range(6)) and len(got) == len(cases) + len(ODD)


def test_every_secret_of_a_text_with_very_many_is_found(spark):
    n = 3 * secret_scan.BLOCK + 5
    docs = spark.createDataFrame([(i, "ü 0123456789abcdef0 " * i) for i in (0, 1, secret_scan.BLOCK, n)], "doc_id long, text string")
    found = {r.doc_id: r.known for r in secret_scan.scan(docs, [0.0] * secret_scan.CHARACTERS**2).collect()}
    for i, spans in found.items():
        assert [tuple(s) for s in spans] == [(20 * k + 2, 2, 20 * k + 19) for k in range(i)]
