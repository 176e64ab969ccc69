"""The sequencing helpers equal plain per-key windows on every path, hot keys included."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from parley.operators.sequence import with_previous, with_running_count, with_running_sum, with_session_number


def _rows(seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(3000):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 60)  # key 1 is a hot key
        t = rnd.choice([None] + list(range(0, 600_000_000, 7_000_000)))
        rows.append((key, t, rnd.choice(["a", "b", None]), rnd.randint(-3, 3), i))
    return rows


def _df(spark):
    return spark.createDataFrame(_rows(), "k long, t long, s string, v long, id long").repartition(7)


def test_previous_matches_lag(spark):
    df = _df(spark)
    order = [F.col("t").asc_nulls_first(), F.col("s").asc_nulls_first(), F.col("id").asc()]
    bucket = F.floor(F.col("t") / 60_000_000)
    got = with_previous(df, ["k"], order, bucket, ["id", "s"]).select("id", "prev_id", "prev_s")
    w = Window.partitionBy("k").orderBy(*order)
    want = df.select("id", F.lag("id").over(w).alias("prev_id"), F.lag("s").over(w).alias("prev_s"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_running_sum_and_count_match_window(spark):
    df = _df(spark)
    order = [F.col("t").asc_nulls_first(), F.col("id").asc()]
    bucket = F.floor(F.col("t") / 60_000_000)
    got = with_running_sum(df, ["k"], order, bucket, F.col("v"), "rs")
    got = with_running_count(got, ["k"], order, bucket, F.col("v") > 0, "rc").select("id", "rs", "rc")
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select(
        "id", F.sum("v").over(w).alias("rs"), F.sum(F.when(F.col("v") > 0, 1).otherwise(0)).over(w).alias("rc")
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_session_numbers_do_not_depend_on_how_ties_are_sorted(spark):
    df = _df(spark).where("t IS NOT NULL").withColumn("at", F.timestamp_micros("t"))
    gap = 20_000_000
    got = with_session_number(df, ["k"], "at", gap, "n").select("k", "t", "n").distinct().collect()
    times, want = {}, set()
    for key, t, *_ in _rows():
        if t is not None:
            times.setdefault(key, set()).add(t)
    for key, found in times.items():
        n, last = 0, None
        for t in sorted(found):
            n += last is None or t - last >= gap
            last = t
            want.add((key, t, n))
    assert sorted(map(tuple, got)) == sorted(want)
