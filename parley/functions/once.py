"""Filtering by columns that are costly to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """``df.where(condition)`` with the columns that it looks at computed once, before the filter.

    Spark moves filters below projections by copying the columns' expressions
    into them, so a column built in several steps would be computed many
    times over. It does not move them past a column that depends on the row's place.
    Works on streams as well.
    """
    placed = df.withColumn("__place", F.spark_partition_id())
    return placed.where(condition & (F.col("__place") >= 0)).drop("__place")
