"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

from parley.llm import lexical_search
from tests.llm.conftest import ODD

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _brute(docs, items, k):
    counted = [(i, Counter(w.translate(LOWER) for w in WORD.findall(t or ""))) for i, t in docs]
    counted = [(i, c, c.total()) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(n for _, _, n in counted)
    df = Counter(w for _, c, _ in counted for w in c)
    out = []
    for item, text in items:
        terms = {w.translate(LOWER) for w in WORD.findall(text or "")}
        weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) for w in terms}
        scores = []
        for i, c, n in counted:
            m = 100 - 50 + (50 * n * n_docs) // n_terms
            score = sum(weight[w] * ((10**9 * c[w]) // (1000 * c[w] + 20 * m)) for w in terms if w in c)
            if score:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def _search(spark, docs, items, k):
    found = lexical_search.search(
        spark.createDataFrame([(i, t, 1, 1) for i, t in docs], "doc_id long, text string, n int, score int").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"), k,
    )
    return sorted(tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect())


def _made_up(n_docs, n_items):
    rng = random.Random(n_docs)
    vocabulary = [f"{a}{b}" for a in "abcdeÉß" for b in range(60)]
    text = lambda n: " ".join(vocabulary[min(int(rng.paretovariate(0.4)), len(vocabulary)) - 1] for _ in range(n))
    docs = [(i, text(rng.randrange(1, 80))) for i in range(n_docs)]
    docs += [(n_docs + i, docs[7][1]) for i in range(100)] + [(3, "a0 a1 A2!"), (3, "a0 a1 A2!")]  # copies, a repeated id
    return docs + [(10_000 + i, t) for i, t in enumerate(ODD)], [(i, text(rng.randrange(1, 30))) for i in range(n_items)]


def test_equals_scoring_every_pair(spark):
    docs, items = _made_up(1500, 30)
    items += [(90, None), (91, ""), (92, "nowhere-to-be-found"), (93, docs[7][1]), (94, "x" * 200_000)]
    assert _search(spark, docs, items, 10) == _brute(docs, items, 10)


def test_words_that_share_coordinates_and_blocks_of_items(spark, monkeypatch):
    docs, items = _made_up(300, 20)
    monkeypatch.setattr(lexical_search, "COORDINATES", 16)
    monkeypatch.setattr(lexical_search, "BLOCK", 100)
    assert _search(spark, docs, items, 5) == _brute(docs, items, 5)


def test_empty_tables(spark):
    assert _search(spark, [], [(1, "a")], 5) == []
    assert _search(spark, [(1, "a b")], [], 5) == []
    assert _search(spark, [(1, None)], [(1, "a")], 5) == []


def test_rows_of_one_item_count_together(spark):
    docs = [(1, "red"), (2, "blue sky"), (3, "green"), (None, "red blue")]
    assert [r[:3] for r in _search(spark, docs, [(1, "red"), (1, "blue"), (1, "red")], 5)] == [(1, 1, 1), (1, 2, 2)]
