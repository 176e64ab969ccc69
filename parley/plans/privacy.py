"""Erasing customers from the stored tables, and copies in which no real id is left."""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.operators import ingest
from parley.schemas import MESSAGE_COLUMNS, MESSAGES_TABLE, ORDERS_TABLE
from parley.sources import jsonl, tables, warehouse
from parley.sources.parquet_io import utc_micros_timestamps

FEED_TABLE, ARCHIVE_TABLE = "chat_feed", "chat_archive_lines"

PEOPLE = ["courierId", "customerId", "fromId", "toId"]


# --- erasure ------------------------------------------------------------------

def _payload_is_of(rows: DataFrame, text: Column, ids: list[int]) -> DataFrame:
    """``rows`` with ``erase``: whether the payload in ``text`` is one of the listed customers'.

    A record is its customer's. Without a usable customer id it is the
    sender's or recipient's, unless that is the courier. Text that is no record
    counts if a listed id stands in it as a number of its own.
    """
    typed = ingest.apply_schema(ingest.decode(rows.withColumn("__payload", text), "__payload"))

    def other(key: str) -> Column:
        person = F.col(f"_t_{key}")
        return F.coalesce(person.isin(ids), F.lit(False)) & ~person.eqNullSafe(F.col("_t_courierId"))

    numbers = F.regexp_extract_all("__payload", F.lit("-?[0-9]+"), F.lit(0))
    written = F.exists(numbers, lambda n: n.isin([str(i) for i in ids]) | F.ltrim(n, F.lit("-")).isin([str(i) for i in ids]))
    erase = F.when(F.col("malformed"), written).when(F.col("_t_customerId").isNotNull(), F.col("_t_customerId").isin(ids)).otherwise(
        other("fromId") | other("toId")
    )
    return typed.select(*rows.columns, F.coalesce(erase, F.lit(False)).alias("erase"))


def erase_customers(spark: SparkSession, target: str, customer_ids: list[int]) -> DataFrame:
    """Remove chosen customers' data from the tables of warehouse ``target``: (table_name, n_removed, n_kept).

    Covers the stored messages and the raw payloads that could bring them
    back. Each table is switched to its new rows in one step; a run that was
    stopped between tables is completed by running it again. Only parts of
    tables that hold such data are rewritten. The old parts stay on disk until
    the folders that :func:`parley.sources.warehouse.replaced_folders` lists are deleted.
    """
    ids = sorted(set(customer_ids))
    marks: dict[str, Callable[[DataFrame], DataFrame]] = {
        MESSAGES_TABLE: lambda rows: rows.withColumn("erase", F.coalesce(F.col("customerId").isin(ids), F.lit(False))),
        FEED_TABLE: lambda rows: _payload_is_of(rows, F.col("value"), ids),
        ARCHIVE_TABLE: lambda rows: _payload_is_of(rows, jsonl.clean_line(F.col("value")), ids),
    }
    counts = [(table, *warehouse.delete(spark, target, table, mark, "erase")) for table, mark in marks.items()]
    return spark.createDataFrame(counts, "table_name string, n_removed long, n_kept long")


# --- pseudonyms ---------------------------------------------------------------

def _replacer(spark: SparkSession, secret: str, kind: str) -> Callable[[str], Column]:
    """Replaces an id by its encryption under a key made from the secret and the kind of id.

    One AES block holds the whole id, so different ids never collide. The key
    comes from a one-row table, because literals show up in plans and logs.
    """
    key = hashlib.pbkdf2_hmac("sha256", secret.encode("utf-8"), f"pseudonym/{kind}".encode(), 200_000)
    held = spark.createDataFrame([(bytearray(key),)], "key binary").scalar()

    def replaced(column: str) -> Column:
        block = F.unhex(F.lpad(F.hex(F.col(column)), 16, "0"))
        return F.lower(F.hex(F.aes_encrypt(block, held, F.lit("ECB"), F.lit("PKCS")))).alias(column)

    return replaced


def pseudonymized_copy(spark: SparkSession, tables_dir: str, target: str, secret: str) -> DataFrame:
    """Write the chat tables to the new folder ``target`` with every id replaced by text; returns the copied messages.

    Equal ids get equal text wherever they stand, so joins and summaries work
    on the copy. Order ids and people's ids have separate mappings. The same
    secret gives the same text in every run.
    """
    person, order = _replacer(spark, secret, "person"), _replacer(spark, secret, "order")
    replaced = {**{c: person(c) for c in PEOPLE}, "orderId": order("orderId")}
    for name, rows in ((MESSAGES_TABLE, tables.messages(spark, tables_dir)), (ORDERS_TABLE, tables.orders(spark, tables_dir))):
        with utc_micros_timestamps(spark):
            rows.select(*[replaced.get(c, F.col(c)) for c in rows.columns]).write.parquet(f"{target.rstrip('/')}/{name}")
    return spark.read.parquet(f"{target.rstrip('/')}/{MESSAGES_TABLE}").select(*MESSAGE_COLUMNS)
