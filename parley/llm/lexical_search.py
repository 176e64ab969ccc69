"""Ranked search: the documents that best match the words of each item.

A document scores, for every word of the item that it holds, the word's
rarity times a share that rises with the word's count and falls with the
document's length. All scores are whole numbers.

Items and documents each form a tree whose nodes hold, coordinate by
coordinate, the largest values below them. The product of two nodes therefore
bounds the score of every item below one with every document below the
other. Where it is less than the weakest score that still ranks for those
items, the whole pair of branches is left out; the result is exact.

Each task searches its own documents, in trees of one Arrow batch each. It
starts from scores that some of the corpus is known to reach, so it returns
little besides what ranks in the end. Items are taken in blocks of about
``BLOCK`` words, so what is sent to the tasks is bounded.

Rows of one item_id are one item with the words of all. Null texts and texts
without words are not ranked and find nothing, and neither are documents
without a doc_id. Repeated rows rank each for itself.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.llm.store import stored

BLOCK = 1_000_000
#: Coordinates of a node; words share them where there are more words, which loosens bounds but keeps them valid.
COORDINATES = 4096
#: Documents per leaf, and branches per node of both trees.
LEAF, FANOUT = 32, 8
#: One document in so many is searched first, for scores to start from.
FIRST = 64

_WORD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII letters and digits and of any other script, A-Z in lower case."""
    return (text or b"").translate(_WORD).split()


@dataclass
class Node:
    """Items ``items`` with the largest number of words that one of them has at each coordinate."""

    items: list[int]
    counts: dict[int, int]
    below: list["Node"] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.at = np.fromiter(self.counts, np.int64, len(self.counts))
        self.most = np.fromiter(self.counts.values(), np.float64, len(self.counts))


def item_tree(items: list[np.ndarray], rarity: np.ndarray, coordinates: int) -> list[Node]:
    """Roots over items (their word numbers); items that share their rarest word are neighbours."""
    order = sorted((i for i, w in enumerate(items) if len(w)), key=lambda i: (int(items[i][rarity[items[i]].argmax()]), i))
    nodes = [Node([i], dict(Counter((items[i] % coordinates).tolist()))) for i in order]
    while len(nodes) > FANOUT:
        groups = [nodes[i : i + FANOUT] for i in range(0, len(nodes), FANOUT)]
        nodes = [Node(sum((n.items for n in g), []), dict(reduce(lambda a, b: a | b, (Counter(n.counts) for n in g))), g) for g in groups]
    return nodes


class Best:
    """The ``k`` best documents of each item so far; ``weakest`` is the score that a document needs to rank."""

    def __init__(self, start: np.ndarray, k: int) -> None:
        self.k, self.weakest = k, np.maximum(start, 1).astype(np.float64)
        self.scores: list[np.ndarray] = [np.zeros(0)] * len(start)
        self.ids: list[np.ndarray] = [np.zeros(0, np.int64)] * len(start)

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        ranks = scores >= self.weakest[item]
        if not ranks.any():
            return
        scores, ids = np.r_[self.scores[item], scores[ranks]], np.r_[self.ids[item], ids[ranks]]
        if len(scores) >= self.k:
            first = np.lexsort((ids, -scores))[: self.k]
            scores, ids = scores[first], ids[first]
            self.weakest[item] = scores[-1]
        self.scores[item], self.ids[item] = scores, ids


class Documents:
    """A tree over documents, given as the values ``value`` that they have for words ``word``, document by document."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, word: np.ndarray, value: np.ndarray, coordinates: int) -> None:
        starts = np.cumsum(lengths) - lengths
        # Documents with the same strongest word are neighbours, so that few leaves hold high values for a word.
        strongest = np.maximum.reduceat(value.astype(np.int64) << 20 | word & 0xFFFFF, starts) & 0xFFFFF
        order = np.argsort(strongest, kind="stable")
        self.ids, lengths = ids[order], lengths[order]
        ends = np.cumsum(lengths)
        moved = np.repeat(starts[order] - (ends - lengths), lengths) + np.arange(len(word))
        self.word, self.value = word[moved], value[moved].astype(np.float64)
        self.place = np.repeat(np.arange(len(ids)), lengths)
        self.edges = np.r_[0, ends][np.r_[0 : len(ids) : LEAF, len(ids)]]
        leaves = np.zeros((len(self.edges) - 1, coordinates))
        np.maximum.at(leaves.reshape(-1), self.place // LEAF * coordinates + self.word % coordinates, self.value)
        self.levels = [leaves]
        while len(self.levels[-1]) > FANOUT:
            low = self.levels[-1]
            self.levels.append(np.maximum.reduceat(low, np.arange(0, len(low), FANOUT)))

    def search(self, roots: list[Node], items: list[np.ndarray], best: Best, n_words: int) -> None:
        """Add to ``best`` every document that ranks for an item."""
        wanted = np.zeros(n_words)
        top = len(self.levels) - 1
        for root in roots:
            self._visit(root, top, np.arange(len(self.levels[top])), items, best, wanted)

    def _visit(self, node: Node, level: int, at: np.ndarray, items: list[np.ndarray], best: Best, wanted: np.ndarray) -> None:
        bounds = self.levels[level][np.ix_(at, node.at)] @ node.most
        near = bounds >= best.weakest[node.items].min()
        at, bounds = at[near], bounds[near]
        if not len(at):
            return
        if level or node.below:
            if level:
                at = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                at = at[at < len(self.levels[level - 1])]
            for below in node.below or [node]:
                self._visit(below, max(level - 1, 0), at, items, best, wanted)
            return
        item = node.items[0]
        wanted[items[item]] = 1
        for i in np.argsort(-bounds):
            if bounds[i] < best.weakest[item]:
                break
            here, first = slice(*self.edges[at[i] : at[i] + 2]), at[i] * LEAF
            scores = np.bincount(self.place[here] - first, self.value[here] * wanted[self.word[here]])
            best.add(item, scores, self.ids[first : first + len(scores)])
        wanted[items[item]] = 0


def _counted(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n words, the numbers ``words`` of those in ``numbers``, their ``counts``) of documents with words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, n, found, counts = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                spelled = words(text.as_py())
                if spelled:
                    held = Counter(map(numbers.get, spelled))
                    held.pop(None, None)
                    ids.append(doc_id), n.append(len(spelled)), found.append(list(held)), counts.append(list(held.values()))
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()))
            arrays = [pa.array(x, kind) for x, kind in zip((ids, n, found, counts), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n", "words", "counts"])

    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return stored(texts.mapInArrow(count, "doc_id long, n long, words array<int>, counts array<int>"), "word-counts")


def _candidates(counted: DataFrame, items: list[np.ndarray], rarity: np.ndarray, n_docs: int, n_terms: int, start: np.ndarray, k: int) -> DataFrame:
    """(item, doc_id, score): the best documents of every task, among them the best of all."""
    coordinates = min(COORDINATES, len(rarity))
    roots = item_tree(items, rarity, coordinates)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(start, k)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, n = (batch.column(i).to_numpy() for i in (0, 1))
            word, tf = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            lengths = batch.column(2).value_lengths().to_numpy()
            m = np.repeat(50 + 50 * n * n_docs // n_terms, lengths)
            value = rarity[word] * (1_000_000_000 * tf // (1000 * tf + 20 * m))
            Documents(ids, lengths, word, value, coordinates).search(roots, items, best, len(rarity))
        if not items:
            return
        found = [np.full(len(s), i) for i, s in enumerate(best.scores)]
        yield pa.RecordBatch.from_pydict({
            "item": np.concatenate(found).astype(np.int32), "doc_id": np.concatenate(best.ids),
            "score": np.concatenate(best.scores).astype(np.int64),
        })

    return counted.where(F.size("words") > 0).mapInArrow(search, "item int, doc_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spelled: dict = {}
    for item_id, text in items.select("item_id", F.col("text").cast("binary")).collect():  # about BLOCK words
        spelled.setdefault(item_id, set()).update(words(text))
    numbers = {w: i for i, w in enumerate(sorted(set().union(*spelled.values())))}
    sets = [np.array(sorted(numbers[w] for w in ws), np.int64) for ws in spelled.values()]
    counted = _counted(docs, numbers)
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held_by = np.zeros(len(numbers), np.int64)
    for r in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect():  # one row per word of the block
        held_by[r["word"]] = r["count"]
    rarity = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held_by.tolist()], np.int64)
    nothing = np.zeros(len(sets), np.int64)
    some = counted.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST)) == 0)
    reached = _ranked(_candidates(some, sets, rarity, n_docs, n_terms, nothing, k), k).where(F.col("rank") == k)
    start = nothing.copy()
    for r in reached.collect():  # one row per item of the block
        start[r["item"]] = r["score"]
    found = _ranked(_candidates(counted, sets, rarity, n_docs, n_terms, start, k), k)
    names = items.sparkSession.createDataFrame([*enumerate(spelled)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    return found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents of each item that score above 0: (item_id, rank, doc_id, score).

    ``rank`` counts from 1; equal scores rank by doc_id, which is a whole number.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // (BLOCK * 6)) or 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    return reduce(DataFrame.union, (_search_block(docs, items.where(block == b), k) for b in range(blocks)))
