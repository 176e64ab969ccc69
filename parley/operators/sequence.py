"""Order-aware sequencing within a group, safe for very large groups.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one
task, and one conversation can hold a large share of all rows. The helpers
here split each key into buckets that follow the sort order (for example
the minute of the message time) and work in two levels:

1. a window per ``(key, bucket)``, which stays small even for a hot key;
2. a window per ``key`` over one summary row per bucket, whose size is the
   number of buckets, not the number of rows;

and join the per-bucket carry back on ``(key, bucket)``. The shuffle before
the first window is hash-partitioned by ``(key, bucket)``, so the join back
reuses it.

The bucket must be non-decreasing along the sort order within a key; a null
bucket sorts first.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NULL_BUCKET = -(2**62)
_B = "__bucket"


def _with_bucket(df: DataFrame, bucket: Column) -> DataFrame:
    return df.withColumn(_B, F.coalesce(bucket.cast("long"), F.lit(_NULL_BUCKET)))


def _join_back(x: DataFrame, per_bucket: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join per-bucket values back to the rows on (keys, bucket), null keys included.

    Null-safe equality keeps rows with a null key and stops Spark from adding
    a not-null filter to one side only, so both sides keep identical plans
    below their shuffle and the shuffle of the rows is reused. A key that
    cannot be null is compared plainly, so that the rows stay where they are.
    """
    right = per_bucket.select(*[F.col(k).alias(f"__r_{k}") for k in keys], F.col(_B).alias("__r_b"),
                              *[c for c in per_bucket.columns if c not in keys and c != _B])
    same = lambda k: x[k].eqNullSafe(right[f"__r_{k}"]) if x.schema[k].nullable else x[k] == right[f"__r_{k}"]
    cond = [same(k) for k in keys] + [x[_B] == right["__r_b"]]
    return x.join(right, cond, how).drop(*[f"__r_{k}" for k in keys], "__r_b")


def with_previous(df: DataFrame, keys: list[str], order: list[Column], bucket: Column, carry: list[str],
                  prefix: str = "prev_") -> DataFrame:
    """Add ``<prefix><c>`` for each ``carry`` column: its value on the previous
    row of the same key in ``order``, null on the key's first row. Rows whose
    sort keys tie should carry equal values, or which one comes first is
    arbitrary, as with any window."""
    x = _with_bucket(df, bucket)
    inner = Window.partitionBy(*keys, _B).orderBy(*order)
    payload = F.struct(*[F.col(c) for c in carry])
    x = x.withColumn("__prev", F.lag(payload).over(inner)).withColumn("__rn", F.row_number().over(inner))
    # The last row of each bucket; the rows are already clustered by (keys, bucket).
    lasts = x.groupBy(*keys, _B).agg(F.max_by(payload, F.col("__rn")).alias("__last"))
    across = Window.partitionBy(*keys).orderBy(_B)
    carry_in = lasts.select(*keys, _B, F.lag("__last").over(across).alias("__carry"))
    out = _join_back(x, carry_in, keys, "left")
    prev = F.when(F.col("__rn") == 1, F.col("__carry")).otherwise(F.col("__prev"))
    out = out.withColumn("__prev", prev)
    for c in carry:
        out = out.withColumn(f"{prefix}{c}", F.col("__prev").getField(c))
    return out.drop("__prev", "__rn", "__carry", _B)


def with_running_sum(df: DataFrame, keys: list[str], order: list[Column], bucket: Column, value: Column,
                     name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` (a long) from the key's first row up
    to and including this row, in ``order``."""
    x = _with_bucket(df, bucket).withColumn("__v", F.coalesce(value.cast("long"), F.lit(0)))
    inner = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.withColumn("__local", F.sum("__v").over(inner))
    totals = x.groupBy(*keys, _B).agg(F.sum("__v").alias("__bucket_total"))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, _B, F.coalesce(F.sum("__bucket_total").over(before), F.lit(0)).alias("__offset"))
    out = _join_back(x, offsets, keys, "inner")
    return out.withColumn(name, F.col("__offset") + F.col("__local")).drop("__v", "__local", "__offset", _B)


def with_running(df: DataFrame, keys: list[str], order: list[Column], bucket: Column, parts: dict[str, str],
                 before: str | None = None) -> DataFrame:
    """Replace each column of ``parts`` by its running ``min``, ``max`` or ``sum``
    (as the dict says) from the key's first row up to and including this row, in
    ``order``. Nulls count for nothing; a sum is zero before its first value, and
    its values must not be negative. ``before`` names a struct to add, with what
    the parts were on the row before."""
    x = _with_bucket(df, bucket)
    inner = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.select(*[c for c in x.columns if c not in parts], *[getattr(F, how)(c).over(inner).alias(c) for c, how in parts.items()])
    if before:
        x = x.withColumn(before, F.lag(F.struct(*parts)).over(Window.partitionBy(*keys, _B).orderBy(*order)))
    # The values only fall, only rise or add up within a bucket, so its last ones are those of the whole bucket.
    lasts = x.groupBy(*keys, _B).agg(*[(F.min if how == "min" else F.max)(c).alias(c) for c, how in parts.items()])
    earlier = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = lasts.select(*keys, _B, *[getattr(F, how)(c).over(earlier).alias(f"__o_{c}") for c, how in parts.items()])
    out = _join_back(x, offsets, keys, "inner")
    merged = {
        "min": F.least, "max": F.greatest,
        "sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
    }
    total = lambda c, here: merged[parts[c]](here, F.col(f"__o_{c}"))
    changed = {c: total(c, F.col(c)) for c in parts}
    if before:
        changed[before] = F.struct(*[total(c, F.col(before).getField(c)).alias(c) for c in parts])
    return out.withColumns(changed).drop(*[f"__o_{c}" for c in parts], _B)


def with_next(df: DataFrame, keys: list[str], ts: str, bucket: Column, name: str) -> DataFrame:
    """Add ``name``: the time ``ts`` of the key's next row, null on its last. Times must differ within a key; null sorts first.

    Only the last row of a bucket has to look beyond it, so these rows meet in a
    window per key, while the others stay with their bucket.
    """
    inner = Window.partitionBy(*keys, _B).orderBy(ts)
    x = _with_bucket(df, bucket).withColumn("__next", F.lead(ts).over(inner)).withColumn("__first", F.first(ts).over(inner))
    x = x.withColumn("__stays", F.when(F.col("__next").isNotNull(), F.col(_B)))
    later = F.lead("__first").over(Window.partitionBy(*keys, "__stays").orderBy(_B))
    return x.withColumn(name, F.when(F.col("__stays").isNull(), later).otherwise(F.col("__next"))).drop(
        "__next", "__first", "__stays", _B
    )


def with_running_count(df: DataFrame, keys: list[str], order: list[Column], bucket: Column, flag: Column,
                       name: str) -> DataFrame:
    """Add ``name``: how many rows with ``flag`` true there are from the key's
    first row up to and including this row, in ``order``. With ``flag``
    always true this is the row's 1-based position (tied rows get
    consecutive positions in arbitrary order)."""
    return with_running_sum(df, keys, order, bucket, F.when(flag, 1).otherwise(0), name)


def minute_bucket(ts: str) -> Column:
    """Minute of a timestamp as a long: a bucket that follows time order."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(60_000_000))


def with_session_number(df: DataFrame, keys: list[str], ts: str, gap_micros: int, name: str) -> DataFrame:
    """Add ``name``: the row's 1-based session within its key; a new one begins
    after ``gap_micros`` or more without a row.

    Gap and count are found in one pass: sessions that begin inside a minute
    are counted there, and whether a minute opens one is seen from the last
    time of the minute before. Rows that tie in time share a session however
    they are sorted.
    """
    x = _with_bucket(df, minute_bucket(ts)).withColumn("__t", F.unix_micros(F.col(ts)))
    inner = Window.partitionBy(*keys, _B).orderBy("__t")
    x = x.withColumn("__begins", F.coalesce(F.col("__t") - F.lag("__t").over(inner) >= gap_micros, F.lit(False)).cast("long"))
    x = x.withColumn("__local", F.sum("__begins").over(inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    minutes = x.groupBy(*keys, _B).agg(F.min("__t").alias("__from"), F.max("__t").alias("__to"), F.sum("__begins").alias("__inside"))
    across = Window.partitionBy(*keys).orderBy(_B)
    minutes = minutes.withColumn(
        "__opens", F.coalesce(F.col("__from") - F.lag("__to").over(across) >= gap_micros, F.lit(True)).cast("long")
    )
    through = F.sum(F.col("__opens") + F.col("__inside")).over(across.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    offsets = minutes.select(*keys, _B, (through - F.col("__inside")).alias("__offset"))
    out = _join_back(x, offsets, keys, "inner")
    return out.withColumn(name, F.col("__offset") + F.col("__local")).drop("__t", "__begins", "__local", "__offset", _B)
