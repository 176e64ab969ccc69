"""Parquet writing conventions shared by every job that writes tables."""

from contextlib import contextmanager

from pyspark.sql import SparkSession

_TIMESTAMP_TYPE = "spark.sql.parquet.outputTimestampType"


@contextmanager
def utc_micros_timestamps(spark: SparkSession):
    """Write timestamps as Parquet TIMESTAMP(MICROS, UTC-adjusted) inside the block.

    Spark's default, the legacy INT96 encoding, is read by other engines as
    a time without zone; the standard logical type keeps instants and full
    microsecond precision for every reader. The previous setting is restored.
    """
    old = spark.conf.get(_TIMESTAMP_TYPE, None)
    spark.conf.set(_TIMESTAMP_TYPE, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(_TIMESTAMP_TYPE)
        else:
            spark.conf.set(_TIMESTAMP_TYPE, old)
