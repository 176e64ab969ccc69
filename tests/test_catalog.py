"""Two streams fill named tables; other sessions read them and the stored summary."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import _norm
from parley.operators.summary import summarize
from parley.plans import feed, storage
from parley.schemas import MESSAGES_TABLE, ORDERS_TABLE, QUARANTINE_TABLE, SUMMARY_VIEW
from parley.sources import catalog, jsonl, tables
from parley.streaming.source import read_feed_stream


def _multiset(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


@pytest.fixture
def database(spark, tmp_path):
    name = f"chat_{tmp_path.name}".replace("-", "_").lower()
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path / 'catalog'}'")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def test_two_streams_with_a_restart(spark, odd_dir, tmp_path, database):
    landing, archive = str(tmp_path / "land"), str(tmp_path / "archive")
    deliveries, lines = tables.feed(spark, odd_dir), tables.archive_lines(spark, odd_dir)
    for part in range(2):
        deliveries.where(f"event_seq % 2 = {part}").repartition(2).write.parquet(f"{landing}/{part}")
        lines.where(f"line_no % 2 = {part}").write.mode("append").parquet(archive)
        streams = {
            "feed": read_feed_stream(spark, landing, max_files_per_trigger=1),
            "archive": jsonl.scan_lines(spark.readStream.schema(lines.schema).parquet(archive)).select("value"),
        }
        storage.load_catalog(streams, database, str(tmp_path / "checkpoints"))

    one_each = jsonl.scan_lines(lines).select(F.monotonically_increasing_id().alias("event_seq"), "value")
    parts = zip(feed.route_feed(deliveries), feed.route_feed(one_each))
    msgs, ords, rejects = (a.unionByName(b) for a, b in parts)
    other = spark.newSession()
    assert _multiset(other.table(f"{database}.{MESSAGES_TABLE}")) == _multiset(msgs)
    assert _multiset(other.table(f"{database}.{ORDERS_TABLE}")) == _multiset(ords)
    assert _multiset(other.table(f"{database}.{QUARANTINE_TABLE}").select("value", "reason")) == _multiset(rejects.select("value", "reason"))
    assert _multiset(other.table(f"{database}.{SUMMARY_VIEW}")) == _multiset(summarize(msgs, ords))


def test_existing_rows_stay_and_a_batch_counts_once(spark, sf001, database):
    orders = tables.orders(spark, sf001)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in orders.schema.fields)
    spark.sql(f"CREATE TABLE {database}.{ORDERS_TABLE} ({columns}) USING parquet")
    orders.write.insertInto(f"{database}.{ORDERS_TABLE}")
    catalog.create_if_needed(spark, database)
    assert catalog.append(orders.limit(5), database, ORDERS_TABLE, "w", 0)
    assert not catalog.append(orders.limit(5), database, ORDERS_TABLE, "w", 0)
    assert catalog.append(orders.limit(5), database, ORDERS_TABLE, "other", 0)
    assert spark.table(f"{database}.{ORDERS_TABLE}").count() == orders.count() + 10
