"""Stored tables keep every row exactly once, whoever writes, merges or stops."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.sources import files, latest, warehouse

TABLE = "t"


@pytest.fixture
def store(spark, tmp_path):
    return str(tmp_path / "wh")


def _values(spark, store):
    return Counter(r.x for r in warehouse.read(spark, store, TABLE).collect())


def _rows(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "x long").coalesce(1)


def test_only_one_of_several_writers_creates_a_file(spark, tmp_path):
    path = str(tmp_path / "one" / "file.json")
    with ThreadPoolExecutor(8) as pool:
        created = list(pool.map(lambda i: files.create_text(spark, path, f"writer {i}"), range(16)))
    assert created.count(True) == 1
    assert files.read_text(spark, path) == f"writer {created.index(True)}"
    assert files.names(spark, str(tmp_path / "one"))[-1] == "file.json"


def test_writers_at_the_same_time_lose_nothing(spark, store):
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda i: warehouse.append(_rows(spark, i, i), store, TABLE, f"w{i % 3}-{i}"), range(18)))
    assert _values(spark, store) == {i: 2 for i in range(18)}


def test_a_batch_counts_once_also_after_it_was_merged(spark, store):
    for n in range(9):
        assert warehouse.append(_rows(spark, n), store, TABLE, "stream", n)
    assert warehouse.merge(spark, store, TABLE, fan_in=4) > 0
    parts = len(warehouse.manifest(spark, store, TABLE).parts)
    assert parts < 9
    assert not warehouse.append(_rows(spark, 8), store, TABLE, "stream", 8)
    assert not warehouse.append(_rows(spark, 3), store, TABLE, "stream", 3)
    assert _values(spark, store) == {n: 1 for n in range(9)}
    assert warehouse.manifest(spark, store, TABLE).done == {"stream": 8}
    by_batch = warehouse.read_with_batch(spark, store, TABLE).where(F.col(warehouse.BATCH) == "stream-0000000003")
    assert [r.x for r in by_batch.collect()] == [3]


def test_a_batch_that_arrives_during_a_rewrite_stays(spark, store):
    warehouse.append(_rows(spark, 1, 1, 2), store, TABLE, "a")

    def slow(rows):
        warehouse.append(_rows(spark, 1), store, TABLE, "b")  # another writer is faster
        return rows.dropDuplicates(["x"])

    warehouse.rewrite(spark, store, TABLE, slow)
    assert _values(spark, store) == {1: 2, 2: 1}


def test_a_rewrite_starts_again_when_its_rows_were_merged(spark, store):
    for n in range(4):
        warehouse.append(_rows(spark, n), store, TABLE, f"b{n}")
    calls = []

    def slow(rows):
        calls.append(1)
        if len(calls) == 1:
            warehouse.merge(spark, store, TABLE, fan_in=4)
        return rows.where("x > 0")

    warehouse.rewrite(spark, store, TABLE, slow)
    assert _values(spark, store) == {1: 1, 2: 1, 3: 1} and len(calls) == 2


def test_readers_keep_what_they_began_with(spark, store):
    for n in range(4):
        warehouse.append(_rows(spark, n), store, TABLE, f"b{n}")
    before = warehouse.read(spark, store, TABLE)
    warehouse.rewrite(spark, store, TABLE, lambda rows: rows.where("x = 0"))
    assert before.count() == 4 and _values(spark, store) == {0: 1}
    assert len(warehouse.replaced_folders(spark, store, TABLE)) == 4


def test_half_written_parts_do_not_count(spark, store, tmp_path):
    warehouse.append(_rows(spark, 1), store, TABLE, "a")
    _rows(spark, 7).write.parquet(f"{store}/{TABLE}/parts/left-by-a-stop")
    assert _values(spark, store) == {1: 1}


def test_a_new_column_is_null_in_old_rows_and_for_old_writers(spark, store):
    warehouse.append(_rows(spark, 1), store, TABLE, "a")
    column = T.StructField("note", T.StringType())
    assert warehouse.add_column(spark, store, TABLE, column) and not warehouse.add_column(spark, store, TABLE, column)
    warehouse.append(_rows(spark, 2).withColumn("note", F.lit("n")), store, TABLE, "b")
    warehouse.append(_rows(spark, 3), store, TABLE, "c")
    assert sorted(map(tuple, warehouse.read(spark, store, TABLE).collect())) == [(1, None), (2, "n"), (3, None)]


def test_more_than_a_thousand_manifests(spark, store):
    for _ in range(2):
        warehouse.create_if_needed(spark, store, TABLE, _rows(spark).schema)
    now = warehouse.manifest(spark, store, TABLE)
    text = files.read_text(spark, f"{store}/{TABLE}/_manifests/000000000/000000000001.json")
    assert now.version == 1 and files.create_text(spark, f"{store}/{TABLE}/_manifests/000000000/000000000999.json", text)
    warehouse.append(_rows(spark, 5), store, TABLE, "a")
    assert warehouse.manifest(spark, store, TABLE).version == 1000 and _values(spark, store) == {5: 1}


def test_latest_rows_survive_merging(spark, store):
    for n in range(12):
        rows = spark.createDataFrame([("a", n), ("a", -n), (None, n) if n < 5 else (f"k{n}", n)], "k string, v int")
        latest.put(rows.coalesce(1), store, TABLE, ["k"], "stream", n)
    got = sorted(map(tuple, latest.read(spark, store, TABLE, ["k"]).collect()), key=str)
    assert got == sorted([("a", 11), ("a", -11), (None, 4), *[(f"k{n}", n) for n in range(5, 12)]], key=str)
    stored = warehouse.read(spark, store, TABLE).count()
    assert stored < 36 and len(warehouse.manifest(spark, store, TABLE).parts) < 8
