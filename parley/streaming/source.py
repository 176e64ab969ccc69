"""The landed payload feed as a stream.

Deliveries land as Parquet files of ``(event_seq, publish_time, value)`` in
a folder (any depth). The stream reads new files as they appear, a bounded
number per micro-batch, which also bounds the ingest rate of a backlog.
"""

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("event_seq", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)


PARQUET = "parquet"
TEXT = "text"


def read_feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None,
                     fmt: str = PARQUET) -> DataFrame:
    """Streaming DataFrame of the deliveries landing under ``landing``.

    ``fmt="parquet"`` reads landed deliveries ``(event_seq, publish_time,
    value)``; ``fmt="text"`` reads JSON Lines files (such as those
    :func:`parley.plans.storage.stream_publish` writes), one payload per
    non-blank line, cleaned like exported lines; they carry no delivery id,
    so every line is its own delivery and ``event_seq`` is null.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == PARQUET:
        return reader.schema(FEED_SCHEMA).parquet(landing)
    if fmt == TEXT:
        from pyspark.sql import functions as F

        from parley.sources.jsonl import clean_line, is_blank

        lines = reader.text(landing).select(clean_line(F.col("value")).alias("value"))
        return lines.where(~is_blank(F.col("value"))).select(
            F.lit(None).cast("long").alias("event_seq"), F.current_timestamp().alias("publish_time"), "value"
        )
    raise ValueError(f"fmt must be '{PARQUET}' or '{TEXT}'")


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, checkpointed).

    The ingest keeps one key per delivery or payload and the incremental
    aggregates one per order, with no watermark because nothing is too
    late, so state grows with the data. Only applies to new checkpoints.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


#: Parts of a query's state per task slot, at most.
STATE_PARTS_PER_SLOT = 3


@contextmanager
def compact_state(spark: SparkSession):
    """Start queries with new checkpoints inside the block, to keep their state in few parts.

    Every part writes files of its own in each micro-batch, however little
    changed, so more of them than keep all task slots busy only take time. A
    query keeps the number it began with. The previous setting is restored.
    """
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, min(int(old), STATE_PARTS_PER_SLOT * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def start_landing_copy(spark: SparkSession, landing: str, output: str, checkpoint: str,
                       max_files_per_trigger: int | None = 1, available_now: bool = True):
    """Copy the deliveries landing under ``landing`` to a Parquet folder, exactly once.

    Spark's file sink records committed files in ``output/_spark_metadata``;
    readers of ``output`` see only committed micro-batches.
    """
    stream = read_feed_stream(spark, landing, max_files_per_trigger)
    writer = stream.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
