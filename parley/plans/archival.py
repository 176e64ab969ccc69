"""Moving finished conversations out of the stored tables into export files."""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.schemas import MESSAGES_TABLE, ORDERS_TABLE
from parley.sources import files, jsonl, warehouse

_RUN = "archived"


def archive_conversations(spark: SparkSession, target: str, exports: str, cutoff: dt.datetime) -> DataFrame:
    """Move all rows of finished orders from warehouse ``target`` to JSON Lines below ``exports``; returns the moved messages.

    An order is finished when its newest message was sent before ``cutoff``;
    without any time it is not. Orders are chosen once per run and kept in
    ``exports``, so a run that was stopped between the tables is completed by
    the next one, which then chooses anew. Tables and files together hold every row
    exactly once at any moment (see :func:`parley.sources.warehouse.move_out`).
    Rows that reach an order after it was moved are ordinary new ones.
    """
    exports = exports.rstrip("/")
    chosen = f"{exports}/chosen"
    for run in files.names(spark, chosen):
        _move(spark, target, exports, run)
    newest = warehouse.read(spark, target, MESSAGES_TABLE).groupBy("orderId").agg(F.max("messageSentTime").alias("newest"))
    finished = newest.where(F.col("newest") < F.lit(cutoff)).select("orderId")
    run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    finished.write.parquet(f"{chosen}/{run}")
    _move(spark, target, exports, run)
    return archived(spark, target, exports, MESSAGES_TABLE, run)


def _move(spark: SparkSession, target: str, exports: str, run: str) -> None:
    """Move the orders that ``run`` chose, from each table that still has them."""
    if files.exists(spark, f"{exports}/finished/{run}") or not files.exists(spark, f"{exports}/chosen/{run}/_SUCCESS"):
        return  # done, or stopped before all orders were chosen
    orders = spark.read.schema("orderId long").parquet(f"{exports}/chosen/{run}").withColumn("finished", F.lit(True))
    for table in (MESSAGES_TABLE, ORDERS_TABLE):
        warehouse.move_out(
            spark, target, table, lambda rows: rows.join(orders, "orderId", "left").select(*rows.columns, "finished"), "finished",
            lambda rows, name: jsonl.write_json_lines(rows, f"{exports}/{table}/{name}"), f"{_RUN}/{run}",
        )
    files.create_text(spark, f"{exports}/finished/{run}", "")


def archived(spark: SparkSession, target: str, exports: str, table: str, run: str | None = None) -> DataFrame:
    """Rows of ``table`` that were moved to ``exports``, by all runs or by one."""
    now = warehouse.manifest(spark, target, table)
    names = warehouse.moved(now, f"{_RUN}/{run}" if run else _RUN)
    return jsonl.read_json_lines(spark, [f"{exports.rstrip('/')}/{table}/{n}" for n in names], now.schema)
