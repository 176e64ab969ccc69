"""Continuous ingest of the payload feed into the chat tables.

One streaming query decodes and routes each micro-batch and appends its
message rows, order rows and rejects to the warehouse tables. Exactly-once:

* redelivered copies (same ``event_seq``) are dropped by streaming
  deduplication, whose state is saved in the checkpoint, so a copy arriving
  in a later batch, or after a restart, is still dropped;
* each micro-batch is appended under the stream's own id, which its
  checkpoint keeps, and its number, so a batch that Spark runs again after a
  failure adds nothing twice, and several streams can fill the same tables.

With ``dedup="payload"`` a payload whose text equals, byte for byte, one seen
earlier is dropped as well (keyed by its SHA-256, so state stays small).
"""

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parley.operators import ingest
from parley.schemas import MESSAGES_TABLE, ORDERS_TABLE, QUARANTINE_TABLE
from parley.sources import catalog, warehouse
from parley.streaming.source import compact_state, read_feed_stream, use_rocksdb_state

#: Adds rows to a table as batch ``number`` of a writer, once: (rows, table, writer, number).
Append = Callable[[DataFrame, str, str, int], object]

DELIVERY = "delivery"
PAYLOAD = "payload"


def deduplicated(stream: DataFrame, dedup: str | None = DELIVERY) -> DataFrame:
    """Drop redelivered copies (``delivery``), repeated payload texts (``payload``) or nothing (None)."""
    if dedup is None:
        return stream
    if dedup == DELIVERY:
        return stream.dropDuplicates(["event_seq"])
    if dedup == PAYLOAD:
        return stream.withColumn("__payload", F.sha2(F.col("value"), 256)).dropDuplicates(["__payload"]).drop(
            "__payload"
        )
    raise ValueError(f"dedup must be '{DELIVERY}' or '{PAYLOAD}'")


def stream_id(batch: DataFrame) -> str:
    """Id of the streaming query that runs ``batch``; it stays the same as long as the checkpoint does."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def _writer(append: Append, name: str, more: Callable[[], tuple[str, ...]]):
    def write_batch(batch: DataFrame, number: int) -> None:
        writer = f"{name}-{stream_id(batch)}"
        prepared = ingest.prepare(batch, more=more()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            append(ingest.message_rows(prepared), MESSAGES_TABLE, writer, number)
            append(ingest.order_rows(prepared), ORDERS_TABLE, writer, number)
            append(ingest.reject_rows(prepared, "event_seq"), QUARANTINE_TABLE, writer, number)
        finally:
            prepared.unpersist()

    return write_batch


def start_feed_ingest(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    name: str = "stream",
    max_files_per_trigger: int | None = 1,
    dedup: str | None = DELIVERY,
    available_now: bool = True,
    processing_time: str | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Start ingesting the feed landing under ``landing`` into warehouse ``target``.

    ``available_now`` processes everything present, in bounded batches, and
    stops; otherwise the query runs on a ``processing_time`` trigger.
    Restarting with the same ``checkpoint`` resumes where it stopped.
    ``fmt="text"`` ingests published JSON Lines files; their lines have no
    delivery id, so delivery deduplication does not apply to them.
    """
    if fmt == "text" and dedup == DELIVERY:
        dedup = None
    stream = read_feed_stream(spark, landing, max_files_per_trigger, fmt)
    return start_ingest(stream, target, checkpoint, name, dedup, available_now, processing_time)


def start_ingest(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    name: str = "stream",
    dedup: str | None = DELIVERY,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ingesting any stream of payloads, such as a message broker's, into warehouse ``target``.

    ``stream`` has the payload text (or its bytes) in ``value``. Deliveries
    are told apart by ``event_seq``; a stream without that column can only be
    deduplicated by payload. The other arguments are those of
    :func:`start_feed_ingest`.
    """
    warehouse.ensure_chat_tables(stream.sparkSession, target)

    def append(rows: DataFrame, table: str, writer: str, number: int) -> None:
        warehouse.append(rows, target, table, writer, number)

    more = lambda: warehouse.adopted_keys(stream.sparkSession, target)
    return _start(stream, append, checkpoint, name, dedup, available_now, processing_time, more)


def start_catalog_ingest(
    stream: DataFrame,
    database: str,
    checkpoint: str,
    name: str = "stream",
    dedup: str | None = DELIVERY,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Like :func:`start_ingest`, into the chat tables of catalog database ``database``."""
    catalog.create_if_needed(stream.sparkSession, database)

    def append(rows: DataFrame, table: str, writer: str, number: int) -> None:
        catalog.append(rows, database, table, writer, number)

    return _start(stream, append, checkpoint, name, dedup, available_now, processing_time)


def _start(stream: DataFrame, append: Append, checkpoint: str, name: str, dedup: str | None,
           available_now: bool, processing_time: str | None, more: Callable[[], tuple[str, ...]] = tuple) -> StreamingQuery:
    stream = stream.withColumn("value", F.col("value").cast("string"))
    if "event_seq" not in stream.columns:
        stream = stream.withColumn("event_seq", F.lit(None).cast("long"))
        dedup = None if dedup == DELIVERY else dedup
    use_rocksdb_state(stream.sparkSession)
    writer = deduplicated(stream, dedup).writeStream.foreachBatch(_writer(append, name, more)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with compact_state(stream.sparkSession):
        return writer.start()
