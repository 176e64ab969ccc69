"""Jobs over ``chat_messages`` that follow each conversation in time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.operators import conversation as C
from parley.sources import tables


def stage_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the shown stage changes from one message to the next within orders."""
    return C.stage_transition_counts(tables.messages(spark, tables_dir))


def stage_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose shown stage moves backwards in time, a sign of stale app screens."""
    return C.stage_regressions(tables.messages(spark, tables_dir))


def conversation_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Each order's chat split into sessions at silences of at least the gap (default 30 min)."""
    return C.conversation_sessions(tables.messages(spark, tables_dir), gap_seconds)


def reply_gap_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps between consecutive messages by the sides that wrote before and after."""
    return C.reply_gap_stats(tables.messages(spark, tables_dir))


def turn_taking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per conversation: messages and turns among single-role senders, and who went first."""
    return C.turn_taking(tables.messages(spark, tables_dir))


def conversation_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of orders per conversation length (distinct rows per order)."""
    return C.conversation_length_histogram(tables.messages(spark, tables_dir))


def current_order_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chatted order: latest message time, the stage it shows, and its message count."""
    return C.current_order_stage(tables.messages(spark, tables_dir))


def order_messages_lookup(spark: SparkSession, tables_dir: str, order_ids) -> DataFrame:
    """Every stored message of the listed orders with its recency rank (1 = newest)."""
    ids = sorted({int(i) for i in order_ids})
    chosen = tables.messages(spark, tables_dir).where(F.col("orderId").isin(ids))
    return C.messages_with_recency(chosen)


def conversation_transcript_pages(spark: SparkSession, tables_dir: str, page_size: int = 100) -> DataFrame:
    """Each conversation as time-ordered pages of at most ``page_size`` messages."""
    return C.transcript_pages(tables.messages(spark, tables_dir), page_size)
