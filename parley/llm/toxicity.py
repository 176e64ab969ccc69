"""Toxicity scores from a string-kernel support vector machine.

Insults are recognised by their letters in order, not by a word list: two
strings are similar when they share subsequences of four letters, each
weighted by ``DECAY`` to the power of the stretch it spans, so a gap or an
inserted character costs a little instead of everything. Nystroem landmarks
(a fixed number of training words) turn the kernel into a short feature
vector for a linear support vector machine.

Because the kernel is an inner product of subsequence weights, the trained
machine folds into one fixed table with a weight per four letters; scoring
a word is a sum of table entries and no landmark is compared at run time.
A text scores as its most insulting word does. Punctuation inside a word is
dropped and letters standing alone are joined first (``i.d.i.o.t``,
``i d i o t``).

Labels are per document, so training alternates: words of toxic documents
start as suspects if clean documents hardly use them, and after each round
only the suspects that the machine itself finds insulting stay.
"""

import re
from collections.abc import Iterator
from itertools import combinations
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.llm.store import labelled_sample

LETTERS = 32
DECAY = 0.7
#: The last letter of a subsequence stands at most so far from its first; what spans more weighs under DECAY**SPAN.
SPAN = 12
LANDMARKS = 500
MAX_TRAINING_DOCS = 24_000
#: How likely a suspect's documents may be toxic by chance alone.
MAX_CHANCE = 1e-4
MAX_SUSPECTS = 3_000
MAX_CLEAN_WORDS = 200_000
#: Clean words that a training round starts with or adds.
ROUND_WORDS = 6_000
_CACHE_SIZE = 300_000

_DROP = bytes(c for c in range(128) if not (chr(c).isalnum() or chr(c) in " \t\n\r\v\f"))
_SPACED = re.compile(rb"(?<![^\s])((?:[A-Za-z]\s){3,}[A-Za-z])(?![^\s])")
#: Byte -> letter code: a-z 1-26, digits 27, other scripts 28-30; 31 marks a word's beginning.
_CODE = np.zeros(256, np.int32)
_CODE[97:123] = np.arange(1, 27)
_CODE[48:58] = 27
_CODE[128:] = 28 + np.arange(128) % 3


def words_of(text: str | None) -> set[bytes]:
    """Distinct lower-case words of three or more bytes, without punctuation, separated letters joined."""
    data = (text or "").encode("utf-8", "replace").lower().translate(None, _DROP + b"\xc2\xc3")
    words = set(data.split())
    if any(len(w) == 1 for w in words):
        words.update(re.sub(rb"\s", b"", m) for m in _SPACED.findall(data))
    return {w for w in words if len(w) > 2}


def _by_span(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(word index of each first letter, letters as one number, weight) of all subsequences, one span after the other.

    The letters have a row for each way to place the two inner ones.
    """
    lengths = np.array([len(w) + 1 for w in words])
    codes = _CODE[np.frombuffer(b"".join(b"\0" + w for w in words), np.uint8)]
    ends = np.cumsum(lengths)
    codes[ends - lengths] = LETTERS - 1
    owner = np.repeat(np.arange(len(words)), lengths)
    after = ends[owner] - np.arange(len(codes))
    for last in range(3, min(SPAN, lengths.max() - 1) + 1):
        second, third = np.array(list(combinations(range(1, last), 2))).T
        places = np.flatnonzero(after > last)
        for at in np.array_split(places, len(places) // 50_000 + 1):  # a single word may have millions of letters
            inner = codes[at + np.arange(last)[:, None]]
            what = (inner[0] * LETTERS**3 + codes[at + last]) + inner[second] * LETTERS**2 + inner[third] * LETTERS
            yield owner[at], what, DECAY**last


def subsequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word index, letters as one number, weight) of every subsequence; the weights of a word have norm 1."""
    parts = [(np.tile(who, len(what)), what.ravel(), np.full(what.size, weight)) for who, what, weight in _by_span(words)]
    who, what, weight = (np.concatenate(x) for x in zip(*parts))
    norm = np.sqrt(np.bincount(who, weight**2, minlength=len(words)))
    return who, what, weight / norm[who]


def margins(words: list[bytes], table: np.ndarray) -> np.ndarray:
    """The machine's output for each word (without its bias)."""
    out = [np.zeros(0)]
    for i in range(0, len(words), 1000):
        part = words[i : i + 1000]
        total, squares = np.zeros(len(part)), np.zeros(len(part))
        for who, what, weight in _by_span(part):
            total += np.bincount(who, weight * table[what].sum(axis=0), minlength=len(part))
            squares += np.bincount(who, minlength=len(part)) * (len(what) * weight**2)
        out.append(total / np.sqrt(squares))
    return np.concatenate(out)


class _Landmarks:
    """Kernel values between words and a fixed set of landmark words."""

    def __init__(self, words: list[bytes]):
        who, what, weight = subsequences(words)
        self.letters, column = np.unique(what, return_inverse=True)
        self.column = np.full(LETTERS**4, len(self.letters), np.int32)
        self.column[self.letters] = np.arange(len(self.letters))
        self.rows = np.zeros((len(self.letters) + 1, len(words)), np.float32)  # the last row stays zero
        np.add.at(self.rows, (column, who), weight)

    def kernel(self, words: list[bytes]) -> np.ndarray:
        out = np.zeros((len(words), self.rows.shape[1]), np.float32)
        for i in range(0, len(words), 100):
            who, what, weight = subsequences(words[i : i + 100])
            column = self.column[what]
            shared = np.flatnonzero(column < len(self.letters))
            shared = shared[np.argsort(who[shared], kind="stable")]
            if len(shared):
                present, starts = np.unique(who[shared], return_index=True)
                values = self.rows[column[shared]] * weight[shared, None].astype(np.float32)
                out[i + present] = np.add.reduceat(values, starts)
        return out


def _svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, c: float = 30.0) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    for _ in range(15):
        active = np.flatnonzero(y * (x @ w.astype(np.float32)) < 1)
        left, right = ridge.copy(), np.zeros(len(w))
        for part in np.array_split(active, len(active) // 4000 + 1):  # few rows at a time in full precision
            rows = x[part].astype(np.float64)
            weighted = c * rows.T * weight[part]
            left += weighted @ rows
            right += weighted @ y[part]
        new = np.linalg.solve(left, right)
        if np.allclose(new, w, atol=1e-5):
            break
        w = new
    return w


def _with_inserted(word: bytes, n: int, rng: np.random.Generator) -> bytes:
    for _ in range(n):
        at = int(rng.integers(1, len(word)))
        word = word[:at] + bytes([int(rng.integers(97, 123))]) + word[at:]
    return word


def train(suspects: dict[bytes, int], clean: list[bytes], rounds: int = 5) -> tuple[np.ndarray, float]:
    """Fold a machine that tells insults from clean words into (table over letters, bias).

    ``suspects`` has the number of toxic documents with each word; the more,
    the more a word weighs. After each round the suspects that look clean
    leave, and the clean words that look most insulting join. Copies with one
    to three inserted letters teach the machine to see through such disguises.
    """
    rng = np.random.default_rng(0)
    spoiled = {_with_inserted(w, k, rng): n / 2 for w, n in suspects.items() for k in (1, 2, 3) if len(w) > 3}
    given = suspects | {w: n for w, n in spoiled.items() if w not in suspects}
    words, support = list(given), np.minimum(np.array(list(given.values()), np.float64), 50) / 50
    half = LANDMARKS // 2
    marks = _Landmarks(words[:half] + clean[:half])
    values, vectors = np.linalg.eigh(marks.kernel(words[:half] + clean[:half]).astype(np.float64))
    keep = values > 1e-3 * values.max()
    root = (vectors[:, keep] / np.sqrt(values[keep])).astype(np.float32)
    toxic, used = marks.kernel(words) @ root, np.ones(len(words), bool)
    chosen = np.arange(min(ROUND_WORDS, len(clean)))
    ordinary = marks.kernel([clean[j] for j in chosen]) @ root
    for i in range(rounds):
        x = np.concatenate([toxic[used], ordinary])
        y = np.concatenate([np.ones(used.sum()), -np.ones(len(ordinary))])
        weight = np.concatenate([support[used] * len(ordinary) / support[used].sum() / 4, np.ones(len(ordinary))])
        w = _svm(x, y, weight)
        table = np.zeros(LETTERS**4, np.float32)
        table[marks.letters] = marks.rows[:-1] @ (root @ w[:-1])
        looks_toxic = toxic @ w[:-1] + w[-1] > 0
        used = looks_toxic if looks_toxic.any() else used
        hardest = np.argsort(-margins(clean, table), kind="stable")[:ROUND_WORDS]
        new = np.setdiff1d(hardest, chosen)
        chosen, ordinary = np.concatenate([chosen, new]), np.concatenate([ordinary, marks.kernel([clean[j] for j in new]) @ root])
    return table, float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> dict | None:
    """Learn from a bounded sample of labelled documents; None when one of the labels is missing."""
    share = labels.agg(F.avg(label)).first()[0]
    if not share or share == 1:
        return None
    least = max(2, ceil(log(MAX_CHANCE) / log(share)))
    sample = labelled_sample(docs, labels, label, MAX_TRAINING_DOCS)

    @F.pandas_udf("array<binary>")
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(words_of(t)) for t in texts])

    # One document per distinct text, so that copies don't make their rare words look typical.
    once = sample.groupBy(F.xxhash64("text").alias("h")).agg(F.max("label").alias("label"), F.min_by("text", "id").alias("text"))
    used = once.select("label", F.explode(words("text")).alias("word")).where(F.length("word") <= 40)
    counts = used.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    suspects = (
        counts.where((F.col("toxic") >= least) & (F.col("toxic") > 8 * F.col("clean")))
        .orderBy(F.desc(F.col("toxic") - 8 * F.col("clean")), "word").limit(MAX_SUSPECTS)
    )
    clean = counts.where(F.col("clean") > 2 * F.col("toxic")).orderBy(F.xxhash64("word")).limit(MAX_CLEAN_WORDS)
    chosen = suspects.select("word", "toxic", F.lit(True).alias("suspect")).union(clean.select("word", "toxic", F.lit(False)))

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["toxic", "word"], ascending=[False, True])
        insults, usual = rows[rows["suspect"]], list(rows["word"][~rows["suspect"]])
        if insults.empty or not usual:
            return pd.DataFrame({"letters": [], "bias": []})
        usual = [usual[i] for i in np.random.default_rng(1).permutation(len(usual))]
        letters, bias = train(dict(zip(insults["word"], insults["toxic"])), usual)
        return pd.DataFrame({"letters": [letters.tobytes()], "bias": [bias]})

    # One task fits the machine to at most MAX_SUSPECTS + MAX_CLEAN_WORDS words.
    found = chosen.groupBy(F.lit(0).alias("all")).applyInPandas(learn, "letters binary, bias double").first()
    if found is None:
        return None
    model = {"table": np.frombuffer(found.letters, np.float32), "bias": found.bias, "scale": 1.0, "shift": 0.0}
    seen = sample.select("label", strongest(F.col("text"), model).alias("m")).toPandas()  # two numbers a training document
    model["scale"], model["shift"] = _calibrate(seen["m"].to_numpy(), seen["label"].to_numpy())
    return model


def _calibrate(m: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic curve from margins to probabilities, by Newton steps."""
    x, w = np.stack([m, np.ones(len(m))], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (y - p) - 0.01 * w)
        w += np.clip(step, -5, 5)
    return float(w[0]), float(w[1])


def strongest(text: Column, model: dict) -> Column:
    """The largest margin among the words of a whole text; -3 for a text without words."""
    table, bias = model["table"], model["bias"]

    @F.pandas_udf("double")
    def most(texts: pd.Series) -> pd.Series:
        known: dict[bytes, float] = {}
        out = []
        for t in texts:
            words = words_of(t)
            if len(known) > _CACHE_SIZE:
                known.clear()
            new = [w for w in words if w not in known]
            known.update(zip(new, margins(new, table).tolist()))
            out.append(max(map(known.__getitem__, words), default=-3.0 - bias) + bias)
        return pd.Series(out, dtype="float64")

    return most(text)


def score(text: Column, model: dict | None) -> Column:
    """Probability that a whole text is toxic; 0 for every text when there was nothing to learn from."""
    if model is None:
        return F.lit(0.0)
    return 1 / (1 + F.exp(-(model["scale"] * strongest(text, model) + model["shift"])))
