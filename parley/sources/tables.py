"""Locating and reading the chat tables in a folder.

A folder of tables holds each table as one Parquet file
``<name>.parquet``, as a Parquet folder ``<name>/``, or in the form that the
jobs of this library write (see :mod:`parley.sources.warehouse`). Paths go through Hadoop's FileSystem API, so local paths,
HDFS and object stores all work.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parley.schemas import MESSAGE_SCHEMA, MESSAGES_TABLE, ORDER_SCHEMA, ORDERS_TABLE
from parley.sources import warehouse


def _fs_exists(spark: SparkSession, path: str) -> bool:
    try:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    except Exception:
        # No JVM gateway (for example a Spark Connect session): local paths only.
        import os

        return os.path.exists(path[len("file:"):] if path.startswith("file:") else path)
    return bool(fs.exists(p))


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: the single file if present, else the folder."""
    single = f"{root.rstrip('/')}/{name}.parquet"
    if _fs_exists(spark, single):
        return single
    return f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``root``; with ``schema``, columns come in that order."""
    path = table_path(spark, root, name)
    df = warehouse.read(spark, root, name) if _fs_exists(spark, f"{path}/_manifests") else spark.read.parquet(path)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MESSAGES_TABLE, MESSAGE_SCHEMA)


def orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ORDERS_TABLE, ORDER_SCHEMA)


def feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chat_feed")


def archive_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chat_archive_lines")


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's task slots when the input has fewer splits.

    A table stored as one small file (or one row group) scans as a single
    task, which would leave CPU-heavy per-row work such as JSON decoding on
    one core. Large inputs already have at least as many splits as slots and
    are returned unchanged, so this never adds a shuffle at scale.
    """
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() >= slots:
            return df
    except Exception:
        # Partition counts are not visible from every kind of session; leave the plan as it is.
        return df
    return df.repartition(slots)
