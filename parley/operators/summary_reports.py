"""Reports over the conversation summary (one row per order and city)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.functions import timeutil
from parley.operators.sequence import with_running_sum

DELAY = "first_responsetime_delay_seconds"


def city_daily_chat_stats(summary: DataFrame) -> DataFrame:
    """Per city and UTC start date: conversations, messages per side, starters, answers."""
    label = F.col("first_message_by")
    return (
        summary.where(F.col("conversation_started_at").isNotNull())
        .groupBy("city_code", timeutil.utc_date("conversation_started_at").alias("start_date"))
        .agg(
            F.count(F.lit(1)).alias("n_conversations"),
            F.sum("num_messages_courier").alias("n_courier_messages"),
            F.sum("num_messages_customer").alias("n_customer_messages"),
            F.count_if(label == "Customer").alias("n_by_customer"),
            F.count_if(label == "Courier").alias("n_by_courier"),
            F.count_if(label == "Unknown").alias("n_by_unknown"),
            F.count(DELAY).alias("n_answered"),
            F.avg(DELAY).alias("avg_delay_seconds"),
        )
    )


def nearest_rank_percentiles(df: DataFrame, group: str, value: str, percents: dict[str, int],
                             bucket_width: int = 3600) -> DataFrame:
    """Exact nearest-rank percentiles of a whole-number ``value`` per ``group``.

    Percentile p is the smallest value d with at least p percent of the
    group's values at most d. Values are first counted per (group, value),
    then a cumulative count runs over the sorted distinct values; the
    comparison ``100 * cumulative >= p * n`` stays in exact integers. The
    cumulative count is two-level (per ``bucket_width`` range of values,
    then across ranges), so a group holding most of the rows is still
    spread over many tasks.
    """
    counted = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    totals = counted.groupBy(group).agg(F.sum("_n").alias("_total"))
    bucket = F.floor(F.col(value) / F.lit(bucket_width))
    ranked = with_running_sum(counted, [group], [F.col(value).asc()], bucket, F.col("_n"), "_cum")
    ranked = ranked.join(totals, ranked[group].eqNullSafe(totals[group])).drop(totals[group])
    aggs = [F.max("_total").alias("n")]
    for name, p in percents.items():
        reached = F.col("_cum") * F.lit(100) >= F.col("_total") * F.lit(p)
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    aggs.append(F.max(value).alias("max_value"))
    return ranked.groupBy(group).agg(*aggs)


def response_delay_by_city(summary: DataFrame) -> DataFrame:
    """Exact count, p50, p90, p99 and maximum of first reply delays per city."""
    answered = summary.where(F.col(DELAY).isNotNull()).select("city_code", DELAY)
    q = nearest_rank_percentiles(answered, "city_code", DELAY, {"p50": 50, "p90": 90, "p99": 99})
    return q.select(
        "city_code",
        F.col("n").alias("n_answered"),
        "p50", "p90", "p99",
        F.col("max_value").alias("max_delay"),
    )


def approx_delay_quantiles(summary: DataFrame, accuracy: int = 1000) -> DataFrame:
    """One-pass approximate p50, p90, p99 of first reply delays per city.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per city, so its
    memory is bounded whatever the city's size; the returned values occur in
    the data and their rank is within ``1/accuracy`` of n (0.1 percent by
    default) of the exact nearest-rank position.
    """
    answered = summary.where(F.col(DELAY).isNotNull())
    q = F.percentile_approx(DELAY, [0.5, 0.9, 0.99], accuracy)
    return answered.groupBy("city_code").agg(
        F.count(F.lit(1)).alias("n_answered"), q.alias("_q")
    ).select(
        "city_code", "n_answered",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def unanswered_conversations(summary: DataFrame) -> DataFrame:
    """Conversations where exactly one side wrote."""
    courier = F.col("first_courier_message").isNotNull()
    customer = F.col("first_customer_message").isNotNull()
    return summary.where(courier != customer).select(
        "order_id",
        "city_code",
        F.when(~courier, F.lit("Courier")).otherwise(F.lit("Customer")).alias("silent_side"),
        F.when(~courier, F.col("num_messages_customer")).otherwise(F.col("num_messages_courier")).alias(
            "n_unanswered_messages"
        ),
        "conversation_started_at",
        "last_message_time",
        "last_message_order_stage",
    )


def slow_first_response(summary: DataFrame, threshold_seconds: int = 300) -> DataFrame:
    """Conversations whose first reply took longer than ``threshold_seconds``."""
    return summary.where(F.col(DELAY) > F.lit(threshold_seconds)).select(
        "order_id", "city_code", "first_message_by", DELAY, "conversation_started_at"
    )


def last_stage_distribution(summary: DataFrame) -> DataFrame:
    """Per city and last stage: conversations and their share of the city's."""
    counted = summary.groupBy("city_code", "last_message_order_stage").agg(
        F.count(F.lit(1)).alias("n_conversations")
    )
    city_total = F.sum("n_conversations").over(Window.partitionBy("city_code"))
    return counted.select(
        "city_code",
        "last_message_order_stage",
        "n_conversations",
        (F.col("n_conversations") / city_total).cast("double").alias("share"),
    )


def cancellation_rate_by_city(summary: DataFrame) -> DataFrame:
    """Per city: share of conversations that ended CANCELLED or FAILED."""
    stage = F.col("last_message_order_stage")
    return summary.groupBy("city_code").agg(
        F.count(F.lit(1)).alias("n_conversations"),
        F.count_if(stage == "CANCELLED").alias("n_cancelled"),
        F.count_if(stage == "FAILED").alias("n_failed"),
    ).withColumn(
        "bad_rate", ((F.col("n_cancelled") + F.col("n_failed")) / F.col("n_conversations")).cast("double")
    )


def summary_city_rollup(summary: DataFrame) -> DataFrame:
    """Totals by (city, starter), by city and overall in one ROLLUP."""
    rolled = summary.rollup("city_code", "first_message_by").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("n_conversations"),
        F.sum("num_messages_courier").alias("n_courier_messages"),
        F.sum("num_messages_customer").alias("n_customer_messages"),
        F.count(DELAY).alias("n_answered"),
    )
    level = F.when(F.col("_gid") == 0, "city_starter").when(F.col("_gid") == 1, "city").otherwise("all")
    return rolled.select(
        level.alias("level"), "city_code", "first_message_by",
        "n_conversations", "n_courier_messages", "n_customer_messages", "n_answered",
    )


# Upper bounds (exclusive) of the delay buckets, in seconds, with their labels.
DELAY_BUCKETS = [(10, "0-9"), (30, "10-29"), (60, "30-59"), (300, "60-299"), (3600, "300-3599")]
LAST_BUCKET = "3600+"


def delay_histogram(summary: DataFrame) -> DataFrame:
    """Count of answered conversations per starter side and delay bucket."""
    d = F.col(DELAY)
    bucket = None
    for upper, label in DELAY_BUCKETS:
        bucket = (F.when(d < upper, F.lit(label)) if bucket is None else bucket.when(d < upper, F.lit(label)))
    bucket = bucket.otherwise(F.lit(LAST_BUCKET))
    return (
        summary.where(d.isNotNull())
        .groupBy("first_message_by", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n_conversations"))
    )


def courier_reply_sla_by_hour(summary: DataFrame, limits: tuple[int, ...] = (60, 300, 900)) -> DataFrame:
    """Per city and UTC hour of day: customer-first conversations and the share
    the courier answered within each limit (seconds, exact to the microsecond).

    A conversation is customer-first when the customer wrote and the courier
    either never wrote or wrote later; its hour is that of the first customer
    message.
    """
    c, k = F.col("first_customer_message"), F.col("first_courier_message")
    first = summary.where(c.isNotNull() & (k.isNull() | (c < k)))
    wait = F.unix_micros(k) - F.unix_micros(c)
    hour = (F.pmod(F.unix_micros(c), F.lit(timeutil.MICROS_PER_DAY)) / F.lit(timeutil.MICROS_PER_HOUR)).cast("int")
    aggs = [F.count(F.lit(1)).alias("n_customer_first")]
    for s in limits:
        aggs.append(F.count_if(k.isNotNull() & (wait <= F.lit(s * 1_000_000))).alias(f"_w{s}"))
    grouped = first.groupBy("city_code", hour.alias("hour_of_day")).agg(*aggs)
    shares = [(F.col(f"_w{s}") / F.col("n_customer_first")).alias(f"share_within_{s}s") for s in limits]
    return grouped.select("city_code", "hour_of_day", "n_customer_first", *shares)
