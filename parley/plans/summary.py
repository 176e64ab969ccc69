"""Summary jobs over a folder of chat tables (``chat_messages``, ``chat_orders``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.operators import summary as S
from parley.operators import summary_reports as R
from parley.operators import ingest
from parley.operators.history import summary_versions
from parley.schemas import KNOWN_KEYS
from parley.sources import tables, workspace
from parley.sources.parquet_io import utc_micros_timestamps


def conversation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order and city: starter, first message per side, counts, first reply delay, last stage."""
    return S.summarize(tables.messages(spark, tables_dir), tables.orders(spark, tables_dir))


def unique_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary that ignores replayed messages and keeps one city per order."""
    return S.summarize(tables.messages(spark, tables_dir), tables.orders(spark, tables_dir), unique=True)


def first_sender_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary whose starter is the earliest timestamped message with a role."""
    return S.summarize(tables.messages(spark, tables_dir), tables.orders(spark, tables_dir), starter=S.TIME)


def starter_flag_vs_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary keys where the flag-based and time-based starter labels disagree."""
    return S.starter_disagreements(tables.messages(spark, tables_dir), tables.orders(spark, tables_dir))


def order_lookup(spark: SparkSession, tables_dir: str, order_ids) -> DataFrame:
    """Summary rows of the listed orders; the filter reaches both table scans."""
    ids = sorted({int(i) for i in order_ids})
    return conversation_summary(spark, tables_dir).where(F.col("order_id").isin(ids))


def city_daily_chat_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and UTC start date: conversations, messages per side, starters, answered and mean delay."""
    return R.city_daily_chat_stats(conversation_summary(spark, tables_dir))


def response_delay_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact count, nearest-rank p50, p90, p99 and maximum of first reply delays per city."""
    return R.response_delay_by_city(conversation_summary(spark, tables_dir))


def approx_delay_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p90 and p99 of first reply delays per city in one pass (rank error 1/accuracy)."""
    return R.approx_delay_quantiles(conversation_summary(spark, tables_dir), accuracy)


def unanswered_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversations where one side wrote and the other never answered."""
    return R.unanswered_conversations(conversation_summary(spark, tables_dir))


def slow_first_response(spark: SparkSession, tables_dir: str, threshold_seconds: int = 300) -> DataFrame:
    """Conversations whose first reply took longer than the threshold (default 300 s)."""
    return R.slow_first_response(conversation_summary(spark, tables_dir), threshold_seconds)


def last_stage_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and last stage: conversations and their share of the city's conversations."""
    return R.last_stage_distribution(conversation_summary(spark, tables_dir))


def cancellation_rate_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: share of conversations whose last message shows CANCELLED or FAILED."""
    return R.cancellation_rate_by_city(conversation_summary(spark, tables_dir))


def summary_city_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversation totals by (city, starter), by city and overall, from one ROLLUP."""
    return R.summary_city_rollup(conversation_summary(spark, tables_dir))


def delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answered conversations per starter side and first-reply-delay bucket."""
    return R.delay_histogram(conversation_summary(spark, tables_dir))


def courier_reply_sla_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of customer-first conversations answered within 1, 5 and 15 minutes, per city and UTC hour."""
    return R.courier_reply_sla_by_hour(conversation_summary(spark, tables_dir))


def summary_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of the summary while the feed arrives on top of the stored tables, with the time it held.

    The decoded feed is kept in a working folder, since it is read several times.
    """
    prepared = ingest.prepare(ingest.one_per_delivery(tables.feed(spark, tables_dir)))
    decoded = workspace.fresh_folder(spark, "decoded")
    with utc_micros_timestamps(spark):
        prepared.drop("value", "malformed", "keys", "bad_fields", "reason", *KNOWN_KEYS).write.parquet(decoded)
    prepared = spark.read.parquet(decoded)
    stored = F.lit(None).cast("timestamp")
    messages = tables.messages(spark, tables_dir).withColumn("arrived", stored).unionByName(
        ingest.message_rows(prepared, "publish_time").withColumnRenamed("publish_time", "arrived")
    )
    orders = tables.orders(spark, tables_dir).withColumn("arrived", stored).unionByName(
        ingest.order_rows(prepared, "publish_time").withColumnRenamed("publish_time", "arrived")
    )
    return summary_versions(messages, orders)
