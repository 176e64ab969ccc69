"""Message volume and open conversations over time (UTC buckets)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.functions import roles, timeutil
from parley.operators.sequence import with_running_sum

TS = "messageSentTime"


def volume_columns():
    """Aggregates of a message-volume bucket: totals, per side, no role, orders."""
    courier = F.coalesce(roles.is_courier(), F.lit(False))
    customer = F.coalesce(roles.is_customer(), F.lit(False))
    return [
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(courier).alias("n_courier"),
        F.count_if(customer).alias("n_customer"),
        F.count_if(~courier & ~customer).alias("n_no_role"),
        F.countDistinct("orderId").alias("n_orders"),
    ]


def hourly_message_volume(messages: DataFrame) -> DataFrame:
    """Messages per UTC hour, split by sender side, with distinct orders."""
    timed = messages.where(F.col(TS).isNotNull())
    return timed.groupBy(timeutil.utc_hour(TS).alias("hour_start")).agg(*volume_columns())


def sliding_message_volume(messages: DataFrame, length: str = "15 minutes", slide: str = "5 minutes") -> DataFrame:
    """Message and order counts in sliding windows aligned to the epoch."""
    timed = messages.where(F.col(TS).isNotNull())
    w = F.window(TS, length, slide)
    return timed.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.countDistinct("orderId").alias("n_orders")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_messages", "n_orders")


def order_spans(messages: DataFrame, *keys: str) -> DataFrame:
    """Earliest and latest non-null message time per ``keys``."""
    return messages.where(F.col(TS).isNotNull()).groupBy(*keys).agg(
        F.min(TS).alias("span_start"), F.max(TS).alias("span_end")
    )


def active_conversations_per_minute(messages: DataFrame) -> DataFrame:
    """Orders open in each UTC minute (open from first to last message, inclusive).

    A difference array instead of one row per (order, minute): each order
    adds +1 at its first minute and -1 after its last, the per-minute deltas
    are summed, and a running total over the sorted minutes gives the open
    count from each event minute up to the next. Only those runs with a
    positive count are expanded to minutes, so the work follows the size of
    the answer, not the orders' (possibly years long) spans. The running
    total is bucketed by day so no single task holds every minute.
    """
    minute = timeutil.MICROS_PER_MINUTE
    spans = order_spans(messages, "orderId").select(
        F.floor(F.unix_micros("span_start") / minute).alias("first_min"),
        F.floor(F.unix_micros("span_end") / minute).alias("last_min"),
    )
    ends = F.array(F.struct(F.col("first_min").alias("m"), F.lit(1).alias("d")), F.struct((F.col("last_min") + 1).alias("m"), F.lit(-1).alias("d")))
    deltas = spans.select(F.explode(ends).alias("e")).groupBy("e.m").agg(F.sum("e.d").alias("d"))
    # Within a day: the running total, and the next event minute, up to which it holds.
    within = Window.partitionBy("day").orderBy("m")
    daily = deltas.withColumn("day", F.floor(F.col("m") / F.lit(1440)))
    daily = daily.withColumn("so_far", F.sum("d").over(within)).withColumn("next_m", F.lead("m").over(within))
    # Across days: what earlier days leave open, and the first event of the next one. One row per day with events.
    across = Window.orderBy("day")
    days = daily.groupBy("day").agg(F.sum("d").alias("d"), F.min("m").alias("m"))
    days = days.select(
        "day", (F.sum("d").over(across) - F.col("d")).alias("before"), F.lead("m").over(across).alias("next_day_m")
    )
    runs = daily.join(days, "day").select(
        F.col("m").alias("prev_m"), F.coalesce("next_m", "next_day_m").alias("m"), (F.col("before") + F.col("so_far")).alias("prev_n_open")
    ).where(F.col("prev_n_open") > 0)
    minutes = runs.select(
        F.explode(F.sequence(F.col("prev_m"), F.col("m") - 1)).alias("m"), F.col("prev_n_open").alias("n_open")
    )
    return minutes.select(F.timestamp_micros(F.col("m") * minute).alias("minute_start"), "n_open")


def courier_concurrent_chats(messages: DataFrame) -> DataFrame:
    """Per courier: its order spans and the most of them open at one instant.

    A sweep over span starts (+1) and ends (-1) per courier, with starts
    before ends at equal times so that touching spans overlap; the peak is
    the largest running total. Bucketed by minute so a busy courier's sweep
    is spread over many tasks.
    """
    timed = messages.where(F.col("courierId").isNotNull())
    spans = order_spans(timed, "courierId", "orderId")
    events = spans.select("courierId", F.col("span_start").alias("t"), F.lit(1).alias("d")).unionByName(
        spans.select("courierId", F.col("span_end").alias("t"), F.lit(-1).alias("d"))
    )
    bucket = F.floor(F.unix_micros("t") / F.lit(timeutil.MICROS_PER_MINUTE))
    swept = with_running_sum(events, ["courierId"], [F.col("t").asc(), F.col("d").desc()], bucket, F.col("d"), "open")
    peaks = swept.groupBy("courierId").agg(F.max("open").alias("peak_concurrent"))
    counts = spans.groupBy("courierId").agg(F.count(F.lit(1)).alias("n_orders"))
    return counts.join(peaks, "courierId").select(
        F.col("courierId").alias("courier_id"), "n_orders", "peak_concurrent"
    )


def approx_distinct_customers(messages: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per UTC day: exact message count and HLL estimates of distinct customers and orders.

    DataSketches HLL with 2^14 buckets has a relative standard error near
    0.8 percent; for small days the sketch is still in its exact coupon
    mode, so small counts come out exact.
    """
    timed = messages.where(F.col(TS).isNotNull())
    return timed.groupBy(timeutil.utc_date(TS).alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customerId", lg_config_k)).alias("approx_customers"),
        F.hll_sketch_estimate(F.hll_sketch_agg("orderId", lg_config_k)).alias("approx_orders"),
    )
