"""The individual steps of ingest and summary, each as a job over whole tables.

These expose the building blocks on their own (the projection and filter of
each route, sender roles, the pairing joins, the per-order aggregates, the
recency rank), for inspecting one step of the pipeline at a time. The
summary jobs compose the same operators without materialising the steps.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions import roles, timeutil
from parley.operators import conversation, ingest
from parley.operators.summary import latest_stage
from parley.schemas import MESSAGE_COLUMNS, ORDER_COLUMNS
from parley.sources import tables

TS = "messageSentTime"


def _prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.prepare(ingest.one_per_delivery(tables.feed(spark, tables_dir)))


def message_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid delivery projected to the nine message fields, with the defaults
    for absent keys, as the payload's own text: what the message filter looks at."""
    p = _prepared(spark, tables_dir).where(~F.col("malformed"))
    return p.select("event_seq", *[ingest.raw_value(k).alias(k) for k in MESSAGE_COLUMNS])


def message_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that route as messages: orderId and customerId present and not null."""
    p = _prepared(spark, tables_dir).where(F.col("is_message"))
    return p.select("event_seq", *[ingest.message_value(k).alias(k) for k in MESSAGE_COLUMNS], "message_ok")


def order_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid delivery projected to (cityCode, orderId) as the payload's own text; an absent city becomes 'N/A'."""
    p = _prepared(spark, tables_dir).where(~F.col("malformed"))
    return p.select("event_seq", *[ingest.raw_value(k).alias(k) for k in ORDER_COLUMNS])


def order_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that route as orders: an order id and a city that is not 'N/A'."""
    p = _prepared(spark, tables_dir).where(F.col("is_order"))
    return p.select("event_seq", F.col("_t_cityCode").alias("cityCode"), F.col("_t_orderId").alias("orderId"), "order_ok")


def sender_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored message with its courier, customer and flagged-starter tests."""
    m = tables.messages(spark, tables_dir)
    starter = F.coalesce(F.col("chatStartedByMessage"), F.lit(False)) & roles.has_role()
    return m.select(
        "orderId", "senderAppType", TS,
        roles.is_courier().alias("is_courier"), roles.is_customer().alias("is_customer"), starter.alias("is_starter"),
    )


def orders_join_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of an order row and a message row of the same order."""
    o = tables.orders(spark, tables_dir)
    m = tables.messages(spark, tables_dir)
    return o.join(m.select("orderId", "senderAppType", "chatStartedByMessage", "orderStage", TS), "orderId")


def latest_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chatted order: the latest message time and its stage (ties to the greatest stage)."""
    m = tables.messages(spark, tables_dir)
    return m.groupBy("orderId").agg(F.max(TS).alias("last_message_time"), latest_stage().alias("last_message_order_stage"))


def orders_join_last_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order row with its order's latest message time and stage (null when it has no message)."""
    latest = latest_message(spark, tables_dir)
    return tables.orders(spark, tables_dir).join(latest, "orderId", "left")


def first_message_per_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: the earliest courier and the earliest customer message time."""
    m = tables.messages(spark, tables_dir)
    return m.groupBy("orderId").agg(
        F.min(F.when(roles.is_courier(), F.col(TS))).alias("first_courier_message"),
        F.min(F.when(roles.is_customer(), F.col(TS))).alias("first_customer_message"),
    )


def messages_per_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: courier and customer message counts (stored rows, repeats counted)."""
    m = tables.messages(spark, tables_dir)
    return m.groupBy("orderId").agg(
        F.count_if(roles.is_courier()).alias("num_messages_courier"),
        F.count_if(roles.is_customer()).alias("num_messages_customer"),
    )


def first_message_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: the starter label from the smallest flagged sender with a role."""
    m = tables.messages(spark, tables_dir)
    flagged = F.coalesce(F.col("chatStartedByMessage"), F.lit(False)) & roles.has_role()
    return m.groupBy("orderId").agg(
        roles.starter_label(F.min(F.when(flagged, F.col("senderAppType")))).alias("first_message_by")
    )


def conversation_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: first and last message time over all senders."""
    m = tables.messages(spark, tables_dir)
    return m.groupBy("orderId").agg(
        F.min(TS).alias("conversation_started_at"), F.max(TS).alias("last_message_time")
    )


def response_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: whole seconds between the two sides' first messages, null for a one-sided chat."""
    firsts = first_message_per_role(spark, tables_dir)
    delay = F.abs(timeutil.whole_seconds_between("first_customer_message", "first_courier_message"))
    return firsts.select("orderId", delay.alias("first_responsetime_delay_seconds"))


def message_recency_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored message with its 1-based recency within its order (1 = newest)."""
    return conversation.messages_with_recency(tables.messages(spark, tables_dir))


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored message table read with its declared columns and types."""
    return tables.messages(spark, tables_dir)
