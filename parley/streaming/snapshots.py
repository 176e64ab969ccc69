"""Incrementally maintained aggregates, kept durably.

A streaming ``groupBy`` in update mode emits, after each micro-batch, the
new aggregate of every key the batch touched. These rows are stored under the
batch's number, and the newest row of every key is the current result (see
:mod:`parley.sources.latest`). No watermark is set: nothing is too late, so a
record arriving days after its key's other records still updates it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from parley.sources import latest
from parley.streaming.ingest import stream_id
from parley.streaming.source import compact_state

RESULTS = "results"


def start_snapshot_aggregation(
    stream: DataFrame,
    keys: dict[str, Column],
    aggs: list[Column],
    output: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Maintain ``stream.groupBy(keys).agg(aggs)`` in folder ``output``."""

    def store(batch: DataFrame, number: int) -> None:
        latest.put(batch, output, RESULTS, list(keys), stream_id(batch), number)

    agg = stream.groupBy(*[c.alias(name) for name, c in keys.items()]).agg(*aggs)
    writer = agg.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with compact_state(stream.sparkSession):
        return writer.start()


def read_latest(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """Current result: the newest row of every key."""
    return latest.read(spark, output, RESULTS, keys)
