"""Quality classifier: logistic regression over hashed word n-grams.

The model is trained with follow-the-regularised-leader (FTRL-proximal)
updates, which keep the weights of uninformative n-grams at exactly zero.
A bounded, reproducible sample of labelled documents is dealt over a few
shards, each shard trains its own weights, and the averaged weight vector (a
fixed ``2**BITS`` floats) scores every document as a sparse dot product.
"""

import re
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.llm.store import labelled_sample

BITS = 18
SHARDS = 4
EPOCHS = 6
MAX_TRAINING_DOCS = 16_000
ALPHA, BETA, L1, L2 = 2.0, 1.0, 1e-4, 1e-5

#: A token is a run of letters and digits or a run of other visible characters.
_TOKEN = re.compile(rb"[A-Za-z0-9\x80-\xff]+|[^A-Za-z0-9\x80-\xff\s]+")
_CACHE_SIZE = 300_000
#: Stands for every three-token run that the text has had before.
_AGAIN = np.uint64(0x5851F42D4C957F2D)


class _Codes(dict):
    """Token -> hash; words in capitals share one code, other words ignore case."""

    def __missing__(self, token: bytes) -> int:
        if len(self) >= _CACHE_SIZE:
            self.clear()
        shouted = len(token) > 2 and token.isupper()
        code = self[token] = crc32(b"\0capitals" if shouted else token.lower())
        return code


def features(text: str | None, codes: _Codes) -> np.ndarray:
    """Hashed single tokens, token pairs and repetitions of a whole text."""
    tokens = _TOKEN.findall((text or "").encode("utf-8", "replace"))
    one = np.fromiter(map(codes.__getitem__, tokens), np.uint64, len(tokens))
    two = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    three = np.sort(two[:-1] * np.uint64(0x165667B19E3779F9) + one[2:])
    again = np.full(np.count_nonzero(three[1:] == three[:-1]), _AGAIN, np.uint64)
    return np.concatenate([one * np.uint64(0x9E3779B97F4A7C15), two, again]) >> np.uint64(64 - BITS)


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
    return -shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2)


def train_shard(texts: list[str], labels: list[int]) -> np.ndarray:
    """FTRL-proximal weights; the last one is the bias."""
    size = 2**BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    codes, rows = _Codes(), []
    for text in texts:
        at, count = np.unique(features(text, codes).astype(np.int64), return_counts=True)
        rows.append((np.append(at, size), np.append(10 * count / max(1, count.sum()), 1.0)))
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            w = _weights(z[at], n[at])
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[i]) * x
            grown = n[at] + g * g
            z[at] += g - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    return _weights(z, n).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality") -> np.ndarray:
    """Weights learned from at most ``MAX_TRAINING_DOCS`` labelled documents.

    ``labels`` has (doc_id, label). Without usable labels all weights are
    zero and every score is 0.5.
    """
    sample = labelled_sample(docs, labels, label, MAX_TRAINING_DOCS)

    def shard(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        return pd.DataFrame({"n": [len(rows)], "w": [train_shard(list(rows["text"]), list(rows["label"])).tobytes()]})

    dealt = sample.withColumn("shard", F.pmod(F.xxhash64("id", F.lit(7)), F.lit(SHARDS)))
    models = dealt.groupBy("shard").applyInPandas(shard, "n long, w binary").collect()
    if not models:
        return np.zeros(2**BITS + 1, np.float32)
    return np.average(
        [np.frombuffer(m.w, np.float32) for m in models], axis=0, weights=[m.n for m in models]
    ).astype(np.float32)


def score(text: Column, weights: np.ndarray) -> Column:
    """Probability of label 1 for a whole text (null and empty texts get the bias alone)."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        codes, out = _Codes(), np.empty(len(texts))
        for i, t in enumerate(texts):
            at = features(t, codes)
            out[i] = weights[-1] + (10 * weights[at].mean() if len(at) else 0.0)
        return pd.Series(1 / (1 + np.exp(-np.clip(out, -30, 30))))

    return scored(text)
