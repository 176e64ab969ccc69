"""Sampling and heavy-hitter detection over the message table."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UNIT = 2**53


def order_draw(order_id: str = "orderId", seed: int = 0) -> F.Column:
    """A uniform number in [0, 1) per order, fixed by the order id and the seed.

    It depends on nothing else, so the same orders are drawn whatever the
    partitioning or row order, and all rows of an order share one draw.
    """
    h = F.xxhash64(F.col(order_id), F.lit(seed).cast("long"))
    return F.pmod(h, F.lit(_UNIT)).cast("double") / F.lit(float(_UNIT))


def sampled_conversations(messages: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Every row of each order drawn with probability ``fraction``; a pure filter, no shuffle."""
    return messages.where(order_draw("orderId", seed) < F.lit(fraction))


# --- heavy hitters ---------------------------------------------------------

_SUMMARY = T.StructType([T.StructField("orderId", T.LongType()), T.StructField("c", T.LongType())])


def _misra_gries(counters: int):
    """Per-partition Misra-Gries summary with at most ``counters`` entries.

    Each Arrow batch is counted exactly and merged into the running summary;
    whenever the summary exceeds ``counters`` keys, the (counters+1)-th
    largest count is subtracted from all and non-positive keys are dropped.
    Every kept count underestimates its key by at most n/(counters+1), n
    being the rows seen. The partition's row count is emitted with a null key.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        n = 0
        for b in batches:
            n += len(b)
            summary = summary.add(b["orderId"].value_counts(), fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({"orderId": summary.index.astype("int64"), "c": summary.values.astype("int64")})
        total = pd.DataFrame({"orderId": pd.array([None], dtype="Int64"), "c": [n]})
        yield pd.concat([out.astype({"orderId": "Int64"}), total], ignore_index=True)

    return run


def approx_heavy_orders(messages: DataFrame, share: float = 0.01, counters: int = 400) -> DataFrame:
    """Orders holding at least ``share`` of all rows, found in one pass with bounded memory.

    Partition summaries are summed per order; the sum underestimates a
    count by at most N/(counters+1) (0.25 percent of N for 400 counters).
    Orders whose estimate reaches ``share`` minus that bound are reported,
    so every order at or above ``share`` is found and none below
    ``share - 2 * bound`` is.
    """
    summaries = messages.select("orderId").mapInPandas(_misra_gries(counters), _SUMMARY)
    # At most counters + 1 rows per input partition: small enough to keep cached.
    totals = summaries.groupBy("orderId").agg(F.sum("c").alias("c")).cache()
    n = totals.where(F.col("orderId").isNull()).first()
    n = int(n["c"]) if n is not None else 0
    floor = n * share - n / (counters + 1)
    return totals.where(F.col("orderId").isNotNull() & (F.col("c") >= F.lit(floor))).select(
        F.col("orderId").alias("order_id"), F.col("c").alias("est_messages")
    )
