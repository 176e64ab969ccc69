"""Sampling, sketches, graph and model jobs over the chat tables."""

from pyspark.sql import DataFrame, SparkSession

from parley.operators import graph, models, sketches
from parley.sources import tables


def sampled_conversations(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Every row of a seeded random sample of orders (probability ``fraction``)."""
    return sketches.sampled_conversations(tables.messages(spark, tables_dir), fraction, seed)


def approx_heavy_orders(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Orders holding at least 1 percent of all message rows, from one bounded-memory pass."""
    return sketches.approx_heavy_orders(tables.messages(spark, tables_dir), share)


def customer_courier_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and couriers grouped into connected clusters through shared chats."""
    return graph.customer_courier_components(tables.messages(spark, tables_dir))


def response_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out conversations with actual and predicted first reply delay."""
    return models.response_delay_model(tables.messages(spark, tables_dir), tables.orders(spark, tables_dir))


def cancellation_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out conversations scored for the risk of ending CANCELLED or FAILED."""
    return models.cancellation_risk_model(tables.messages(spark, tables_dir), tables.orders(spark, tables_dir))
