"""Jobs that add feed data to stored chat tables and keep the summary in step.

The stored tables live in a warehouse folder (see
:mod:`parley.sources.warehouse`); every ingest is one named batch, so rows
of a batch can be told apart from history without copying anything.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.operators import summary as S
from parley.plans.feed import ingest_feed
from parley.schemas import MESSAGES_TABLE, ORDERS_TABLE, SUMMARY_COLUMNS, SUMMARY_SCHEMA
from parley.sources import latest, warehouse

SUMMARY_TABLE = "chat_summary"


def ingest_then_summarize(spark: SparkSession, feed: DataFrame, target: str) -> DataFrame:
    """Append the feed's accepted rows to the warehouse tables, then summarise everything."""
    ingest_feed(feed, target)
    return S.summarize(warehouse.read(spark, target, MESSAGES_TABLE), warehouse.read(spark, target, ORDERS_TABLE))


def summary_changes(spark: SparkSession, target: str, batch_id: str) -> DataFrame:
    """Summary rows that batch ``batch_id`` created or changed, with ``change`` 'new' or 'changed'.

    Only orders the batch touched can change, so both summaries are
    computed for those orders alone (a semi-join before aggregating), the
    "before" one from every other batch of the same immutable tables.
    """
    msgs = warehouse.read_with_batch(spark, target, MESSAGES_TABLE)
    ords = warehouse.read_with_batch(spark, target, ORDERS_TABLE)
    new_rows = F.col(warehouse.BATCH) == batch_id
    touched = msgs.where(new_rows).select("orderId").unionByName(ords.where(new_rows).select("orderId")).distinct()
    msgs_t = msgs.join(touched, "orderId", "left_semi")
    ords_t = ords.join(touched, "orderId", "left_semi")
    after = S.summarize(msgs_t.drop(warehouse.BATCH), ords_t.drop(warehouse.BATCH))
    before = S.summarize(msgs_t.where(~new_rows).drop(warehouse.BATCH), ords_t.where(~new_rows).drop(warehouse.BATCH))
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in SUMMARY_COLUMNS])
    cond = (F.col("order_id") == F.col("b_order_id")) & F.col("city_code").eqNullSafe(F.col("b_city_code"))
    joined = after.join(b, cond, "left")
    same = F.lit(True)
    for c in SUMMARY_COLUMNS[2:]:
        same = same & F.col(c).eqNullSafe(F.col(f"b_{c}"))
    change = F.when(F.col("b_order_id").isNull(), F.lit("new")).when(~same, F.lit("changed"))
    return joined.select(*SUMMARY_COLUMNS, change.alias("change")).where(F.col("change").isNotNull())


def ingest_and_report_changes(spark: SparkSession, feed: DataFrame, target: str) -> DataFrame:
    """Ingest the feed as one batch and return the summary rows it created or changed."""
    result = ingest_feed(feed, target)
    return summary_changes(spark, target, result.batch_id)


# --- stored summary kept up to date batch by batch ----------------------------

def build_summary_table(spark: SparkSession, target: str) -> None:
    """Write the stored summary of the warehouse tables from scratch."""
    columns = [*SUMMARY_SCHEMA.fields, T.StructField(latest.VERSION, T.LongType())]
    warehouse.create_if_needed(spark, target, SUMMARY_TABLE, T.StructType(columns))
    before = warehouse.manifest(spark, target, SUMMARY_TABLE).version
    whole = S.summarize(warehouse.read(spark, target, MESSAGES_TABLE), warehouse.read(spark, target, ORDERS_TABLE))
    numbered = whole.select(
        *SUMMARY_COLUMNS, F.lit(before).cast("long").alias(latest.VERSION), F.lit("build").alias(warehouse.BATCH)
    )
    warehouse.rewrite(spark, target, SUMMARY_TABLE, lambda _: numbered)


def read_summary_table(spark: SparkSession, target: str) -> DataFrame:
    """The current stored summary of a warehouse."""
    return latest.read(spark, target, SUMMARY_TABLE, ["order_id"])


def upsert_batch(spark: SparkSession, feed_batch: DataFrame, target: str, batch_id: str) -> None:
    """Append one feed batch to the chat tables and merge it into the stored summary.

    The summary of the orders that the batch touched is computed from their
    whole history and stored as their newest state; nothing is written for
    other orders. A batch that is run again after a stop does what was left
    to do. If another batch is merged at the same time, the summary is
    computed again, so it covers both.
    """
    ingest_feed(feed_batch, target, batch_id=batch_id)
    while True:
        before = warehouse.manifest(spark, target, SUMMARY_TABLE)
        if before.has(batch_id, 0):
            return
        msgs = warehouse.read_with_batch(spark, target, MESSAGES_TABLE)
        ords = warehouse.read_with_batch(spark, target, ORDERS_TABLE)
        this = F.col(warehouse.BATCH) == batch_id
        touched = msgs.where(this).select("orderId").unionByName(ords.where(this).select("orderId")).distinct()
        fresh = S.summarize(msgs.join(touched, "orderId", "left_semi"), ords.join(touched, "orderId", "left_semi"))
        try:
            latest.put(fresh.select(*SUMMARY_COLUMNS), target, SUMMARY_TABLE, ["order_id"], batch_id, expected=before.version)
            return
        except warehouse.Changed:
            continue


def split_feed(feed: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a feed into ``n_batches`` consecutive event_seq ranges (bounds from a quantile sketch)."""
    cuts = feed.approxQuantile("event_seq", [i / n_batches for i in range(1, n_batches)], 0.001)
    bounds = [None] + sorted(set(int(c) for c in cuts)) + [None]
    parts = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("event_seq") > lo)
        if hi is not None:
            cond = cond & (F.col("event_seq") <= hi)
        parts.append(feed.where(cond))
    return parts


def summary_upsert(spark: SparkSession, feed: DataFrame, target: str, n_batches: int = 4,
                   run_id: str | None = None) -> DataFrame:
    """Build the stored summary, then merge the feed into it batch by batch; returns the stored summary."""
    run_id = run_id or uuid.uuid4().hex
    build_summary_table(spark, target)
    for i, part in enumerate(split_feed(feed, n_batches)):
        upsert_batch(spark, part, target, f"upsert-{run_id}-{i:04d}")
    return read_summary_table(spark, target)

