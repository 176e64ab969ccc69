"""Jobs over the landed payload feed (``chat_feed``): decode, type, ingest, report.

The feed holds one row per broker delivery: ``event_seq``, ``publish_time``
and the payload text ``value``. Rows that share an ``event_seq`` are
redelivered copies and are processed once.
"""

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.operators import feed_reports as R
from parley.operators import ingest
from parley.schemas import MESSAGES_TABLE, ORDERS_TABLE, QUARANTINE_TABLE
from parley.sources import tables, warehouse, workspace


def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed row (copies kept) decoded into its key list and the ten known keys as text."""
    feed = tables.spread(tables.feed(spark, tables_dir).select("event_seq", "value"))
    return ingest.decoded_view(ingest.decode(feed), "event_seq")


def schema_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed row with the ten known fields typed and the names of fields that fail."""
    feed = tables.spread(tables.feed(spark, tables_dir).select("event_seq", "value"))
    return ingest.typed_view(ingest.apply_schema(ingest.decode(feed)), "event_seq")


@dataclass
class IngestResult:
    warehouse: str
    batch_id: str
    messages: DataFrame
    orders: DataFrame
    rejects: DataFrame


def route_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Message rows, order rows and rejects of the feed, one delivery per event_seq (nothing written)."""
    prepared = ingest.prepare(ingest.one_per_delivery(feed))
    return ingest.message_rows(prepared), ingest.order_rows(prepared), ingest.reject_rows(prepared, "event_seq")


def ingest_feed(
    feed: DataFrame,
    target: str,
    batch_id: str | None = None,
    write: tuple[str, ...] = ("messages", "orders", "rejects"),
) -> IngestResult:
    """Ingest feed deliveries into the chat tables of warehouse ``target``.

    Decodes and routes each delivery once, appends accepted message rows to
    ``chat_messages``, order rows to ``chat_orders`` and rejects (event_seq,
    payload, reason) to the quarantine table, creating missing tables first.
    The decoded deliveries are persisted while the three tables are written
    so the payloads are parsed only once; a lost block is recomputed from
    the feed. A batch that is run again adds only what a stop kept out.
    """
    spark = feed.sparkSession
    batch_id = batch_id or f"feed-{uuid.uuid4().hex}"
    warehouse.ensure_chat_tables(spark, target)
    more = warehouse.adopted_keys(spark, target)
    prepared = ingest.prepare(ingest.one_per_delivery(feed), more=more).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        msgs = ingest.message_rows(prepared)
        ords = ingest.order_rows(prepared)
        rej = ingest.reject_rows(prepared, "event_seq")
        if "messages" in write:
            warehouse.append(msgs, target, MESSAGES_TABLE, batch_id)
        if "orders" in write:
            warehouse.append(ords, target, ORDERS_TABLE, batch_id)
        if "rejects" in write:
            warehouse.append(rej, target, QUARANTINE_TABLE, batch_id)
    finally:
        prepared.unpersist()
    return IngestResult(target, batch_id, msgs, ords, rej)


def _written(spark: SparkSession, result: IngestResult, table: str) -> DataFrame:
    """Rows that ``result``'s batch wrote to ``table``, read back from storage."""
    rows = warehouse.read_with_batch(spark, result.warehouse, table)
    return rows.where(F.col(warehouse.BATCH) == result.batch_id).drop(warehouse.BATCH)


def adopt_message_field(spark: SparkSession, target: str, key: str) -> bool:
    """Store another payload key as a text column of ``chat_messages`` from now on; false if it is stored already.

    Rows stored before have null in it, and writers that know only the
    declared columns go on. Whatever the key holds, no payload is refused for it.
    """
    return warehouse.add_column(spark, target, MESSAGES_TABLE, T.StructField(key, T.StringType()))


def feed_batch_ingest(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Ingest the whole feed into a warehouse; returns the message rows appended."""
    target = target or workspace.fresh_folder(spark, "warehouse")
    result = ingest_feed(tables.feed(spark, tables_dir), target)
    return _written(spark, result, MESSAGES_TABLE)


def feed_orders_ingest(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Order branch of the ingest; returns the order rows appended."""
    target = target or workspace.fresh_folder(spark, "warehouse")
    result = ingest_feed(tables.feed(spark, tables_dir), target, write=("orders",))
    return _written(spark, result, ORDERS_TABLE)


def rejected_records(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Quarantine of refused and unrouted deliveries; returns the rows written."""
    target = target or workspace.fresh_folder(spark, "warehouse")
    result = ingest_feed(tables.feed(spark, tables_dir), target, write=("rejects",))
    return _written(spark, result, QUARANTINE_TABLE)


def feed_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct top-level key sets of valid deliveries, with unknown keys and first/last arrival."""
    return R.feed_schema_drift(tables.feed(spark, tables_dir))


def feed_quality_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival hour: deliveries, accepted messages and orders, rejects by reason."""
    return R.feed_quality_by_hour(tables.feed(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival date: how late accepted messages reached the feed."""
    return R.late_arrival_report(tables.feed(spark, tables_dir))


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival date: rows, deliveries, redeliveries and republished payloads."""
    return R.duplicate_delivery_report(tables.feed(spark, tables_dir))
