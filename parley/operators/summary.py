"""Per-order conversation summary.

The summary has one row per distinct ``(order_id, city_code)`` among the
pairs of an order row and a message row of the same order. Because every
pair counts, k equal order rows multiply the message counts by k and a
repeated message counts again; an order with two cities gives two rows.

Plan: instead of joining messages to orders and then grouping the pairs
(which ships every message row through the join and needs a second scan of
the messages for the latest stage), the messages are aggregated once per
order (map-side partial aggregation absorbs even a very hot order), the
orders are counted per ``(orderId, cityCode)``, and the two small results
are joined on ``orderId``. Counts are multiplied by the order-row weight;
minima, maxima and the latest stage do not change with repetition. This is
eager aggregation before a join (Yan and Larson, VLDB 1995).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions import roles, timeutil
from parley.schemas import SUMMARY_COLUMNS

FLAG = "flag"
TIME = "time"


def latest_stage(ts="messageSentTime", stage="orderStage") -> Column:
    """Aggregate: stage of the latest message. Null times rank lowest; among
    equal times the greatest stage wins and null stages rank lowest (struct
    ordering puts nulls first)."""
    return F.max(F.struct(F.col(ts).alias("t"), F.col(stage).alias("s"))).getField("s")


def starter_sender(starter: str) -> Column:
    """Aggregate: the sender that decides who started, by flag or by time."""
    sender = F.col("senderAppType")
    if starter == FLAG:
        flagged = F.coalesce(F.col("chatStartedByMessage"), F.lit(False)) & roles.has_role(sender)
        return F.min(F.when(flagged, sender))
    if starter == TIME:
        timed = roles.has_role(sender) & F.col("messageSentTime").isNotNull()
        first = F.min(F.when(timed, F.struct(F.col("messageSentTime").alias("t"), sender.alias("s"))))
        return first.getField("s")
    raise ValueError(f"starter must be '{FLAG}' or '{TIME}', not {starter!r}")


def message_rollup(messages: DataFrame, starter: str = FLAG) -> DataFrame:
    """One row per orderId with the message-side aggregates of the summary."""
    ts = F.col("messageSentTime")
    courier = roles.is_courier()
    customer = roles.is_customer()
    return messages.groupBy("orderId").agg(
        F.min(F.when(courier, ts)).alias("first_courier_message"),
        F.min(F.when(customer, ts)).alias("first_customer_message"),
        F.count_if(courier).alias("n_courier"),
        F.count_if(customer).alias("n_customer"),
        starter_sender(starter).alias("starter_sender"),
        F.min(ts).alias("conversation_started_at"),
        F.max(ts).alias("last_message_time"),
        latest_stage().alias("last_message_order_stage"),
    )


def order_weights(orders: DataFrame) -> DataFrame:
    """Order rows counted per (orderId, cityCode); a null city is one group."""
    return orders.groupBy("orderId", "cityCode").agg(F.count(F.lit(1)).alias("k"))


def one_city_per_order(orders: DataFrame) -> DataFrame:
    """One row per order: the smallest non-null city (binary order), weight 1."""
    return orders.groupBy("orderId").agg(F.min("cityCode").alias("cityCode")).withColumn("k", F.lit(1).cast("long"))


def finish(rollup: DataFrame, weights: DataFrame) -> DataFrame:
    """Join the per-order rollup to the order weights and derive the columns."""
    return present(rollup.join(weights, "orderId", "inner"))


def present(joined: DataFrame, *keep: str) -> DataFrame:
    """The summary's columns, after any ``keep`` columns, of per-order aggregates with their city and order rows ``k``."""
    delay = F.abs(timeutil.whole_seconds_between("first_customer_message", "first_courier_message"))
    return joined.select(
        *keep,
        F.col("orderId").alias("order_id"),
        F.col("cityCode").alias("city_code"),
        "first_courier_message",
        "first_customer_message",
        (F.col("n_courier") * F.col("k")).alias("num_messages_courier"),
        (F.col("n_customer") * F.col("k")).alias("num_messages_customer"),
        roles.starter_label(F.col("starter_sender")).alias("first_message_by"),
        "conversation_started_at",
        delay.alias("first_responsetime_delay_seconds"),
        "last_message_time",
        "last_message_order_stage",
    )


def summarize(messages: DataFrame, orders: DataFrame, starter: str = FLAG, unique: bool = False) -> DataFrame:
    """Conversation summary of a message table and an order table.

    ``starter='flag'`` labels the starter from the flagged messages (the
    smallest flagged sender with a role); ``starter='time'`` from the
    earliest timestamped message with a role. ``unique=True`` counts exact
    repeated messages once and keeps one city per order.
    """
    msgs = messages.select(
        "orderId", "senderAppType", "chatStartedByMessage", "messageSentTime", "orderStage",
        *(["courierId", "fromId", "toId", "customerId"] if unique else []),
    )
    if unique:
        msgs = msgs.dropDuplicates()
        weights = one_city_per_order(orders.select("orderId", "cityCode"))
    else:
        weights = order_weights(orders.select("orderId", "cityCode"))
    return finish(message_rollup(msgs, starter), weights).select(*SUMMARY_COLUMNS)


def starter_disagreements(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Summary keys whose flag-based starter label differs from the time-based one.

    Both labels come from one aggregation of the messages, so the two
    summaries need not be computed and joined separately.
    """
    msgs = messages.select("orderId", "senderAppType", "chatStartedByMessage", "messageSentTime")
    rollup = msgs.groupBy("orderId").agg(
        starter_sender(FLAG).alias("flag_sender"), starter_sender(TIME).alias("time_sender")
    )
    keys = orders.select("orderId", "cityCode").distinct()
    j = rollup.join(keys, "orderId", "inner").select(
        F.col("orderId").alias("order_id"),
        F.col("cityCode").alias("city_code"),
        roles.starter_label(F.col("flag_sender")).alias("by_flag"),
        roles.starter_label(F.col("time_sender")).alias("by_time"),
    )
    return j.where(F.col("by_flag") != F.col("by_time"))
