"""Shards: a permutation of all rows whose places can be computed both ways."""

import numpy as np
import pytest

from parley.llm import sharding


@pytest.mark.parametrize("n", [1, 2, 3, 5, 64, 65, 1000, 4097])
def test_the_shuffle_is_a_permutation_with_an_inverse(n):
    shuffle, rows = sharding.Shuffle(n, 7, seed=3), np.arange(n)
    shard, slot = shuffle.places(rows)
    assert sorted(slot * 7 + shard) == rows.tolist()
    assert (shuffle.numbers(shard, slot) == rows).all()
    with pytest.raises(ValueError):
        shuffle.places(np.array([n]))


def test_neighbours_are_scattered_and_seeds_differ():
    n = 24_000
    shard, slot = sharding.Shuffle(n, 24).places(np.arange(n))
    place = slot * 24 + shard
    assert abs(np.corrcoef(np.arange(n), place)[0, 1]) < 0.03 and abs(np.corrcoef(place[1:], place[:-1])[0, 1]) < 0.03
    assert (sharding.Shuffle(n, 24, seed=1).places(np.arange(n))[0] != shard).mean() > 0.9


def _rows(spark, n):
    rows = [(i if i % 3 else None, f"t{i}", 5, 5) for i in range(n)]  # a third of the ids is null
    return spark.createDataFrame(rows, "doc_id long, text string, slot int, at int")


def test_every_row_has_a_place_that_does_not_depend_on_partitions(spark):
    got = [sharding.into_shards(_rows(spark, 500).repartition(p), 24, ["doc_id", "text"], seed=9) for p in (1, 13)]
    assert got[0].columns == ["doc_id", "text", "at", "shard", "slot"]
    first, second = (sorted(map(tuple, df.collect()), key=str) for df in got)
    assert first == second and sorted(r[1] for r in first) == sorted(f"t{i}" for i in range(500))
    slots = {s: sorted(r[4] for r in first if r[3] == s) for s in range(24)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert {len(v) for v in slots.values()} == {20, 21}
    # The place follows from the row's number alone.
    ordered = sorted(first, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    shard, slot = sharding.Shuffle(500, 24, 9).places(np.arange(500))
    assert [(r[3], r[4]) for r in ordered] == list(zip(shard.tolist(), slot.tolist()))


def test_few_or_no_rows(spark):
    assert sharding.into_shards(_rows(spark, 500).limit(0), 4, ["doc_id"]).collect() == []
    assert {(r.shard, r.slot) for r in sharding.into_shards(_rows(spark, 2), 4, ["doc_id"]).collect()} == {(0, 0), (1, 0)}


def test_written_shards_hold_their_rows_in_order(spark, tmp_path):
    sharded = sharding.into_shards(_rows(spark, 300), 3, ["text"])
    sharding.write_shards(sharded, str(tmp_path / "out"), rows_per_file=40)
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [r.slot for f in files for r in spark.read.parquet(str(f)).select("slot").collect()]
        assert slots == list(range(100)) and len(files) >= 3
