"""Stored results of which only the newest state counts.

Each batch appends the new rows of the groups it touched (say, the orders with
new messages) with a number that rises from batch to batch. A group's current rows are those with its
highest number. Outdated rows go when parts of like size are merged, so a
batch writes about what it touched, and readers scan little more than the
current rows, however many batches there were.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.sources import warehouse

VERSION = "row_version"


def newest(rows: DataFrame, group: list[str]) -> DataFrame:
    """The rows of each group that have its highest number (null is a group of its own)."""
    latest = F.rank().over(Window.partitionBy(*group).orderBy(F.desc(VERSION)))
    return rows.withColumn("__rank", latest).where("__rank = 1").drop("__rank")


def put(rows: DataFrame, target: str, table: str, group: list[str], batch: str, number: int | None = None,
        expected: int | None = None) -> bool:
    """Store the whole new rows of the groups in ``rows``; the other arguments are those of :func:`warehouse.append`."""
    now = warehouse.manifest(rows.sparkSession, target, table)
    added = warehouse.append(rows.withColumn(VERSION, F.lit(now.version if now else 0).cast("long")), target, table, batch, number, expected)
    warehouse.merge(rows.sparkSession, target, table, combine=lambda old: newest(old, group))
    return added


def read(spark: SparkSession, target: str, table: str, group: list[str]) -> DataFrame:
    """The current rows."""
    return newest(warehouse.read(spark, target, table), group).drop(VERSION)
