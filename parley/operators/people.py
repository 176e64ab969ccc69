"""Per-customer and per-courier views of the chats."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.functions import roles, timeutil

TS = "messageSentTime"


def customer_conversation_history(messages: DataFrame) -> DataFrame:
    """Per customer: orders chatted about, messages, messages they sent, first and last time."""
    return messages.groupBy(F.col("customerId").alias("customer_id")).agg(
        F.countDistinct("orderId").alias("n_orders"),
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(roles.is_customer()).alias("n_sent"),
        F.min(TS).alias("first_message_time"),
        F.max(TS).alias("last_message_time"),
    )


def courier_daily_workload(messages: DataFrame) -> DataFrame:
    """Per courier and UTC day: orders chatted on, messages sent, all messages."""
    rows = messages.where(F.col("courierId").isNotNull() & F.col(TS).isNotNull())
    return rows.groupBy(F.col("courierId").alias("courier_id"), timeutil.utc_date(TS).alias("day")).agg(
        F.countDistinct("orderId").alias("n_orders"),
        F.count_if(roles.is_courier()).alias("n_sent"),
        F.count(F.lit(1)).alias("n_messages"),
    )


def top_orders_by_messages(messages: DataFrame, k: int = 10) -> DataFrame:
    """The k orders with the most stored message rows (ties by smaller id).

    ``orderBy(...).limit(k)`` plans as a distributed top-k: each partition
    keeps its k best rows and only those are merged.
    """
    per_order = messages.groupBy("orderId").agg(
        F.count(F.lit(1)).alias("n_messages"), F.countDistinct("customerId").alias("n_customers")
    )
    top = per_order.orderBy(F.col("n_messages").desc(), F.col("orderId").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_messages").desc(), F.col("orderId").asc()))
    return top.select(rank.cast("int").alias("rank"), F.col("orderId").alias("order_id"), "n_messages", "n_customers")


def top_couriers_by_city(messages: DataFrame, orders: DataFrame, k: int = 5) -> DataFrame:
    """Per city, the k couriers who chatted on the most orders there."""
    served = messages.where(F.col("courierId").isNotNull()).select("orderId", "courierId").distinct()
    cities = orders.select("orderId", "cityCode").distinct()
    per_pair = (
        served.join(cities, "orderId")
        .groupBy("cityCode", "courierId")
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )
    w = Window.partitionBy("cityCode").orderBy(F.col("n_orders").desc(), F.col("courierId").asc())
    ranked = per_pair.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        F.col("cityCode").alias("city_code"), F.col("rank").cast("int"), F.col("courierId").alias("courier_id"), "n_orders"
    )


def courier_customer_pairs(messages: DataFrame, min_orders: int = 2) -> DataFrame:
    """Courier and customer pairs who chatted on at least ``min_orders`` orders."""
    rows = messages.where(F.col("courierId").isNotNull())
    pairs = rows.groupBy(F.col("courierId").alias("courier_id"), F.col("customerId").alias("customer_id")).agg(
        F.countDistinct("orderId").alias("n_orders"),
        F.min(TS).alias("first_message_time"),
        F.max(TS).alias("last_message_time"),
    )
    return pairs.where(F.col("n_orders") >= min_orders)


def customer_first_contact(messages: DataFrame) -> DataFrame:
    """Each customer's first conversation: the order with the earliest start."""
    starts = messages.where(F.col(TS).isNotNull()).groupBy("customerId", "orderId").agg(F.min(TS).alias("start"))
    first = F.min(F.struct(F.col("start"), F.col("orderId")))
    return starts.groupBy(F.col("customerId").alias("customer_id")).agg(
        first.getField("orderId").alias("first_order_id"),
        first.getField("start").alias("first_contact_time"),
        F.count(F.lit(1)).alias("n_orders"),
    )


def courier_response_stats(messages: DataFrame) -> DataFrame:
    """Per courier: orders, how often the customer wrote first, unanswered orders, mean reply time."""
    ts = F.col(TS)
    per_order = messages.groupBy("orderId").agg(
        F.min("courierId").alias("courier_id"),
        F.min(F.when(roles.is_customer(), ts)).alias("c"),
        F.min(F.when(roles.is_courier(), ts)).alias("k"),
    ).where(F.col("courier_id").isNotNull())
    customer_first = F.col("c").isNotNull() & (F.col("k").isNull() | (F.col("c") < F.col("k")))
    answered_after = F.col("c").isNotNull() & F.col("k").isNotNull() & (F.col("c") < F.col("k"))
    reply = F.when(answered_after, timeutil.whole_seconds_between("k", "c"))
    return per_order.groupBy("courier_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(customer_first).alias("n_customer_first"),
        F.count_if(F.col("c").isNotNull() & F.col("k").isNull()).alias("n_unanswered"),
        F.avg(reply).alias("avg_reply_seconds"),
    )


def customer_return_cohorts(messages: DataFrame) -> DataFrame:
    """Per week of first chats and later week (from Monday 00:00 UTC): how many of those customers chat again.

    Messages without a time are left out. Each customer is first reduced to
    their active weeks, so the window over a customer is small whatever they wrote.
    """
    day = F.unix_date(timeutil.utc_date(TS))
    monday = day - F.pmod(day - 4, F.lit(7))  # 1970-01-05 was a Monday
    weeks = messages.where(F.col(TS).isNotNull()).select("customerId", monday.alias("week")).distinct()
    joined = weeks.withColumn("cohort", F.min("week").over(Window.partitionBy("customerId")))
    active = joined.groupBy("cohort", ((F.col("week") - F.col("cohort")) / 7).cast("int").alias("week_no")).agg(
        F.count(F.lit(1)).alias("n_active")
    )
    size = F.max(F.when(F.col("week_no") == 0, F.col("n_active"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).select(
        F.date_from_unix_date("cohort").alias("cohort_week"), "week_no", "cohort_size", "n_active",
        (F.col("n_active") / F.col("cohort_size")).alias("share"),
    )
