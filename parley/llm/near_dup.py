"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has a bit set where over half of the hashes of the text's word
shingles have it set. Documents whose fingerprints differ in few bits belong
together, and so do documents linked through others.

Two fingerprints within ``radius`` bits agree on at least ``BLOCKS - radius``
of ``BLOCKS`` blocks of bits, so each fingerprint is sent to one shard per
pair of blocks and meets every partner in at least one of them. A shard
indexes its fingerprints in a BK-tree (children keyed by their distance to
the parent) and follows only edges within the radius. Found fingerprints
leave the tree at once, so a shard yields a few spanning links even when all
its members are near each other, never all pairs. Equal fingerprints are one
node from the start, and large shards are divided into pairs of parts.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from parley.llm.store import stored

SEED = 42
BLOCKS = 6
#: Fingerprints per part of a shard.
PART = 4096


def fingerprint_of(text: str | None, shingle: int) -> int:
    """Unsigned 64-bit SimHash of a whole text; zero without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # for bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    last = min(shingle, len(words)) - 1
    spans = map(slice, (ends - sizes)[: len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED)), ">u8", len(words) - last)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[i : i + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def fingerprint(text: Column, shingle: int) -> Column:
    """SimHash of a whole text as a signed 64-bit number (null counts as empty)."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, shingle) for t in texts], np.uint64).view(np.int64))

    return hashed(text)


def spanning_links(prints: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links (member, first member) that join all fingerprints within ``radius`` bits, directly or through others."""
    children: list[dict[int, int]] = [{}]
    parent, inside = [-1], [1] * len(prints)  # inside: fingerprints left in the subtree
    for i in range(1, len(prints)):
        at = 0
        while True:
            inside[at] += 1
            d = (prints[at] ^ prints[i]).bit_count()
            if d not in children[at]:
                children[at][d] = i
                break
            at = children[at][d]
        children.append({})
        parent.append(at)
    left = [True] * len(prints)

    def take(i: int) -> None:
        left[i] = False
        while i >= 0:
            inside[i] -= 1
            i = parent[i]

    for first in range(len(prints)):
        if not left[first]:
            continue
        take(first)
        reached = [first]
        while reached:
            target, near, stack = prints[reached.pop()], [], [0]
            while stack:
                at = stack.pop()
                if not inside[at]:
                    continue
                d = (prints[at] ^ target).bit_count()
                if d <= radius and left[at]:
                    near.append(at)
                stack.extend(c for apart, c in children[at].items() if d - radius <= apart <= d + radius)
            for i in near:
                take(i)
                yield prints[i], prints[first]
            reached += near


def _shards(radius: int) -> Column:
    """Keys of the shards that a fingerprint ``fp`` belongs to: the values of each choice of blocks."""
    edges = [round(64 * i / BLOCKS) for i in range(BLOCKS + 1)]
    keys = []
    for n, chosen in enumerate(combinations(range(BLOCKS), BLOCKS - radius)):
        mask = sum((1 << edges[b + 1]) - (1 << edges[b]) for b in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(n), F.col("fp").bitwiseAND(F.lit(signed))))
    return F.array(*keys)


def links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``fp`` that join everything within ``radius`` bits."""
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"the radius must be below {BLOCKS} bits")
    members = nodes.select("fp", F.explode(_shards(radius)).alias("shard"))
    sizes = members.groupBy("shard").count().where(F.col("count") > 1)
    parts = F.ceil(F.col("count") / PART)
    part = F.pmod(F.xxhash64("fp", F.lit(1)), parts)
    met = (
        members.join(sizes, "shard")
        .select("shard", "fp", part.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .select("shard", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fp")
        .repartition("shard", "low", "high")
        .sortWithinPartitions("shard", "low", "high")
    )

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found(keys: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if len(keys) else []
            pairs = [p for group in np.split(prints, starts[1:]) for p in spanning_links(group.tolist(), radius)] if len(keys) else []
            return pd.DataFrame(np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

        keys, prints = np.zeros((0, 3), np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch[["shard", "low", "high"]].to_numpy(np.int64)])
            prints = np.concatenate([prints, batch["fp"].to_numpy(np.int64).view(np.uint64)])
            whole = len(keys) - int((keys == keys[-1:]).all(axis=1).sum()) if len(keys) else 0  # the last group may go on
            yield found(keys[:whole], prints[:whole])
            keys, prints = keys[whole:], prints[whole:]
        yield found(keys, prints)

    return met.mapInPandas(linked, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b), the same root for all that hang together.

    Every node points to its smallest neighbour and on to that one's, the
    nodes are merged into what they point to, and the smaller graph goes
    through the same again until no edge is left.
    """
    edges, steps = stored(edges, "near-dup-links"), []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        near = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root"))
        ahead = near.select(F.col("node").alias("root"), F.col("root").alias("next"))
        step = stored(near.join(ahead, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "near-dup-roots")
        steps.append(step)
        merged = edges.join(step.toDF("a", "a_root"), "a").join(step.toDF("b", "b_root"), "b")
        edges = stored(
            merged.where(F.col("a_root") != F.col("b_root"))
            .select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")).distinct(),
            "near-dup-links",
        )
    if not steps:
        return edges.toDF("node", "root")
    found = steps.pop()
    while steps:
        later = found.toDF("root", "last")
        found = steps.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return found


def groups(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """One row per document: (doc_id, fingerprint, component_id).

    ``component_id`` is the smallest doc_id reachable over fingerprints at
    most ``radius`` bits apart, the document's own included. Null and empty
    texts have fingerprint zero and are linked like any other. Rows without
    a doc_id take part but never name a component.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")), "fingerprints")
    nodes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "near-dup-nodes")
    roots = components(links(nodes, radius)).withColumnRenamed("node", "fp")
    rooted = nodes.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(names, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """The documents without those that resemble one with a smaller doc_id; rows without a doc_id stay."""
    later = groups(docs, shingle, radius).where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(later.hint("shuffle_hash"), "doc_id", "left_anti")
