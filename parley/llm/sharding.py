"""Shuffled shards of a corpus in which every row's place can be computed.

Rows are numbered through in the order of their keys. A Feistel network, with
a seed, permutes these numbers; where it leaves the range it is applied again
until it is back (cycle walking), so it is a permutation of exactly the rows.
Place p of the shuffled corpus is slot ``p // shards`` of shard ``p % shards``,
so the shards' sizes differ by one row at most. ``Shuffle`` says where any row
went and which row lies at any place, without a look at the data.

Rows with equal keys take their numbers in any order. Rows with null keys come
first. An empty table has empty shards.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.store import stored

ROUNDS = 6
_IN_PARTITION = 33  # bits that monotonically_increasing_id() gives to the place within a partition


def _mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of ``x`` (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class Shuffle:
    """A permutation of ``rows`` row numbers, dealt out to ``shards``."""

    rows: int
    shards: int
    seed: int = 0

    def _walk(self, numbers: np.ndarray, backwards: bool) -> np.ndarray:
        half = np.uint64(max(1, -(-(self.rows - 1).bit_length() // 2)))
        mask = (np.uint64(1) << half) - np.uint64(1)
        keys = _mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(self.seed % 2**64))
        out = np.array(numbers, np.uint64)
        if (out >= self.rows).any():
            raise ValueError(f"rows are numbered from 0 to {self.rows - 1}")
        outside = np.ones(len(out), bool)
        while outside.any():
            left, right = out[outside] >> half, out[outside] & mask
            for key in keys[::-1] if backwards else keys:
                if backwards:
                    left, right = right ^ (_mixed(left ^ key) & mask), left
                else:
                    left, right = right, left ^ (_mixed(right ^ key) & mask)
            out[outside] = left << half | right
            outside = out >= self.rows
        return out.astype(np.int64)

    def places(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(shard, slot) of rows."""
        place = self._walk(numbers, backwards=False)
        return place % self.shards, place // self.shards

    def numbers(self, shard: np.ndarray, slot: np.ndarray) -> np.ndarray:
        """The rows at (shard, slot)."""
        return self._walk(np.asarray(slot, np.int64) * self.shards + shard, backwards=True)


def numbered(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, int]:
    """(``row`` with all columns of each row and its ``number`` from 0 in the order of ``keys``, how many there are).

    Rows are sorted in ranges, each range counted, and the counts of those
    before it added. Many rows with equal keys are split over ranges.
    """
    order = [f"key{i}" for i in range(len(keys))] + ["salt"]
    keyed = rows.select(F.struct(*[rows[c] for c in rows.columns]).alias("row"), *[rows[k].alias(f"key{i}") for i, k in enumerate(keys)])
    ranges = keyed.withColumn("salt", F.rand(0)).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ranges.select("row", F.monotonically_increasing_id().alias("at")), "numbered-rows")
    part = F.shiftright("at", _IN_PARTITION)
    before, n = [], 0
    for r in sorted(placed.groupBy(part.alias("part")).count().collect()):  # one row per partition
        before.append((r["part"], n))
        n += r["count"]
    starts = F.broadcast(rows.sparkSession.createDataFrame(before, "part long, start long"))
    within = F.col("at").bitwiseAND(F.lit((1 << _IN_PARTITION) - 1))
    return placed.join(starts, part == F.col("part")).select("row", (F.col("start") + within).alias("number")), n


def into_shards(rows: DataFrame, shards: int, keys: list[str], seed: int = 0) -> DataFrame:
    """All rows with their ``shard`` and ``slot`` from 0; columns of these names are replaced."""
    with_number, n = numbered(rows, keys)
    shuffle = Shuffle(n, shards, seed)

    @F.pandas_udf("shard int, slot long")
    def place(numbers: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("shard", "slot"), shuffle.places(numbers.to_numpy()), strict=True)))

    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("shard", "slot")]
    return with_number.select("row", place("number").alias("place")).select(*kept, "place.shard", "place.slot")


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write each shard to its folder ``shard=<n>`` under ``path``, its files and their rows in the order of the slots."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").option("maxRecordsPerFile", rows_per_file).parquet(path)
