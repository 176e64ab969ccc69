"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One binary classifier per bit, over
hashed character trigrams, predicts that bit; the language whose codeword
has the least weighted loss wins, so a few wrong bits are corrected. Bits
that are reliable on the training texts weigh more, and a small gap between
the two best languages flags the text as ambiguous.
"""

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 2048
#: Training documents taken per language, about; fewer where all languages together would have more than TRAINING_DOCS.
DOCS_PER_LANGUAGE = 500
TRAINING_DOCS = 100_000
ROUNDS = 150
#: Best and second-best language closer than this in score: ambiguous.
AMBIGUOUS_GAP = 0.2


def codewords(k: int) -> np.ndarray:
    """A ``k`` x bits matrix of -1 and 1: every split of up to five languages, else random even splits."""
    if k <= 5:
        splits = [s for size in range(1, k // 2 + 1) for s in combinations(range(k), size) if 2 * size < k or 0 in s]
        code = -np.ones((k, len(splits)), np.float32)
        for bit, ones in enumerate(splits):
            code[list(ones), bit] = 1
        return code
    bits = 8 * int(np.ceil(np.log2(k)))
    rng = np.random.default_rng(0)
    half = np.where(np.arange(k) % 2, 1, -1).astype(np.float32)
    return np.stack([rng.permutation(half) for _ in range(bits)], axis=1)


def histogram(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed character trigrams in a whole text."""
    b = np.frombuffer(f" {text or ''} ".lower().encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(BUCKETS, np.float32)
    grams = ((b[:-2] << 16) | (b[1:-1] << 8) | b[2:]) * np.uint32(2654435761)
    counts = np.bincount(grams >> np.uint32(21), minlength=BUCKETS)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def train(texts: list[str], langs: list[str]) -> dict:
    """Codewords, one logistic classifier per bit, and each bit's reliability."""
    names = sorted(set(langs))
    code = codewords(len(names))
    x = np.stack([histogram(t) for t in texts])
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    index = {n: i for i, n in enumerate(names)}
    which = np.array([index[name] for name in langs])
    y = code[which]
    share = (1 / np.bincount(which)[which])[:, None].astype(np.float32) / len(names)  # languages weigh the same
    w = v = np.zeros((x.shape[1], code.shape[1]), np.float32)
    for i in range(ROUNDS):  # gradient steps with momentum
        grad = -(x.T @ (share * y / (1 + np.exp(np.clip(y * (x @ v), -30, 30))))) + 1e-5 * v
        new = v - 4.0 * grad
        v = new + i / (i + 3) * (new - w)
        w = new
    right = (share * (y * (x @ w) > 0)).sum(axis=0)
    return {"names": names, "code": code, "w": w, "trust": np.clip(2 * right - 1, 0.01, 1).astype(np.float32)}


def fit(docs: DataFrame) -> dict | None:
    """Learn every language from a bounded sample of the documents with a text and a language; None without any."""
    known = docs.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    known = known.withColumn("draw", F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)))
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.min("draw").alias("least")).collect()
    if not counts:
        return None
    each = min(DOCS_PER_LANGUAGE, TRAINING_DOCS / len(counts))
    # The least draw of a language always counts, so none is left without a document.
    below = [(r["lang"], max(min(1.0, each / r["n"]) * 1_000_000, r["least"] + 1.0)) for r in counts]
    limits = docs.sparkSession.createDataFrame(below, "lang string, below double")
    chosen = known.join(F.broadcast(limits), "lang").where("draw < below").select("doc_id", "text", "lang")

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        m = train(list(rows["text"]), list(rows["lang"]))
        return pd.DataFrame({k: [m[k].tobytes()] for k in ("code", "w", "trust")} | {"names": [m["names"]]})

    found = chosen.groupBy(F.lit(0).alias("all")).applyInPandas(
        learn, "code binary, w binary, trust binary, names array<string>"
    ).collect()
    if not found:
        return None
    m, k = found[0], len(found[0].names)
    arrays = {x: np.frombuffer(m[x], np.float32) for x in ("code", "w", "trust")}
    return {
        "names": m.names, "trust": arrays["trust"],
        "code": arrays["code"].reshape(k, -1), "w": arrays["w"].reshape(BUCKETS + 1, -1),
    }


def decode(margins: np.ndarray, model: dict) -> np.ndarray:
    """Share of belief per language: a softmin over trust-weighted logistic losses of each codeword."""
    if not margins.shape[1]:
        return np.ones((len(margins), len(model["names"])))
    loss = np.logaddexp(0, -margins[:, None, :] * model["code"][None]) @ model["trust"]
    e = np.exp(loss.min(axis=1, keepdims=True) - loss)
    return e / e.sum(axis=1, keepdims=True)


def predict(text: Column, model: dict | None) -> Column:
    """Struct (lang_pred, score, ambiguous) of a whole text.

    Null texts, texts without a letter, and every text when there was
    nothing to learn from are ``und`` with score 0.
    """

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            if model is None or not isinstance(t, str) or not any(map(str.isalpha, t)):
                out.append(("und", 0.0, True))
                continue
            belief = decode((histogram(t) @ model["w"][:-1] + model["w"][-1])[None], model)[0]
            best = int(belief.argmax())
            rest = np.delete(belief, best)
            out.append((model["names"][best], float(belief[best]), bool(len(rest) and belief[best] - rest.max() < AMBIGUOUS_GAP)))
        return pd.DataFrame(out, columns=["lang_pred", "score", "ambiguous"])

    return predicted(text)
