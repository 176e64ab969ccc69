"""Streaming jobs end with the batch result, whatever the batches, order and restarts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import _norm
from parley.operators import activity, conversation, ingest
from parley.operators.summary import summarize
from parley.plans import feed, storage
from parley.schemas import MESSAGES_TABLE, ORDERS_TABLE, QUARANTINE_TABLE
from parley.sources import tables, warehouse
from parley.streaming import ingest as stream_ingest
from parley.streaming import live


def _multiset(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def _land(spark, root, landing, waves=2, files=3, reverse=False):
    """Land the feed as files in ``waves`` folders; later event_seq first when ``reverse``."""
    f = tables.feed(spark, root).select("event_seq", "publish_time", "value")
    cuts = f.approxQuantile("event_seq", [i / waves for i in range(1, waves)], 0.0)
    bounds = [None] + cuts + [None]
    parts = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("event_seq") > lo)
        if hi is not None:
            cond = cond & (F.col("event_seq") <= hi)
        parts.append(f.where(cond))
    if reverse:
        parts = parts[::-1]
    for i, p in enumerate(parts):
        yield lambda i=i, p=p: p.repartitionByRange(files, "event_seq").write.parquet(f"{landing}/wave-{i}")


@pytest.fixture(scope="module")
def odd_feed_root(odd_dir):
    return odd_dir


def test_stream_ingest_equals_batch_with_restart(spark, odd_feed_root, tmp_path):
    landing, ck, target = str(tmp_path / "land"), str(tmp_path / "ck"), str(tmp_path / "wh")
    for land in _land(spark, odd_feed_root, landing, waves=3, reverse=True):
        land()
        stream_ingest.start_feed_ingest(spark, landing, target, ck, max_files_per_trigger=1).awaitTermination()
    msgs, ords, rej = feed.route_feed(tables.feed(spark, odd_feed_root))
    assert _multiset(warehouse.read(spark, target, MESSAGES_TABLE)) == _multiset(msgs)
    assert _multiset(warehouse.read(spark, target, ORDERS_TABLE)) == _multiset(ords)
    assert _multiset(warehouse.read(spark, target, QUARANTINE_TABLE)) == _multiset(rej)


def test_two_streams_fill_the_same_tables(spark, odd_feed_root, tmp_path):
    target = str(tmp_path / "wh")
    deliveries = tables.feed(spark, odd_feed_root)
    running = []
    for part in range(2):
        deliveries.where(f"event_seq % 2 = {part}").repartition(3).write.parquet(str(tmp_path / f"land{part}"))
        running.append(stream_ingest.start_feed_ingest(spark, str(tmp_path / f"land{part}"), target, str(tmp_path / f"ck{part}")))
    while any(query.isActive for query in running):
        storage.merge_files(spark, target, fan_in=2)
    for query in running:
        query.awaitTermination()
    storage.merge_files(spark, target, fan_in=2)
    assert len(warehouse.manifest(spark, target, MESSAGES_TABLE).parts) < 6
    msgs, ords, _ = feed.route_feed(deliveries)
    assert _multiset(warehouse.read(spark, target, MESSAGES_TABLE)) == _multiset(msgs)
    assert _multiset(warehouse.read(spark, target, ORDERS_TABLE)) == _multiset(ords)


def test_payload_dedup_stream(spark, odd_feed_root, tmp_path):
    landing, ck, target = str(tmp_path / "land"), str(tmp_path / "ck"), str(tmp_path / "wh")
    for land in _land(spark, odd_feed_root, landing, waves=2):
        land()
        stream_ingest.start_feed_ingest(spark, landing, target, ck, dedup=stream_ingest.PAYLOAD).awaitTermination()
    distinct_payloads = tables.feed(spark, odd_feed_root).dropDuplicates(["value"])
    want = ingest.message_rows(ingest.prepare(distinct_payloads))
    assert _multiset(warehouse.read(spark, target, MESSAGES_TABLE)) == _multiset(want)


def test_any_stream_of_payloads_can_be_ingested(spark, odd_feed_root, tmp_path):
    landing, ck, target = str(tmp_path / "land"), str(tmp_path / "ck"), str(tmp_path / "wh")
    payloads = tables.feed(spark, odd_feed_root).select(F.col("value").cast("binary").alias("value"))
    payloads.write.parquet(landing)
    stream = spark.readStream.schema(payloads.schema).parquet(landing)
    stream_ingest.start_ingest(stream, target, ck).awaitTermination()
    want = ingest.message_rows(ingest.prepare(tables.feed(spark, odd_feed_root)))
    assert _multiset(warehouse.read(spark, target, MESSAGES_TABLE)) == _multiset(want)


def test_live_results_equal_batch(spark, odd_feed_root, tmp_path):
    msgs, ords, _ = feed.route_feed(tables.feed(spark, odd_feed_root))
    jobs = [
        (live.start_live_summary, live.read_live_summary, summarize(msgs, ords)),
        (live.start_stage_latest, live.read_stage_latest, conversation.current_order_stage(msgs)),
        (live.start_windowed_volume, live.read_windowed_volume, activity.hourly_message_volume(msgs)),
    ]
    for n, (start, read, want) in enumerate(jobs):
        landing, ck, out = str(tmp_path / f"land{n}"), str(tmp_path / f"ck{n}"), str(tmp_path / f"out{n}")
        for land in _land(spark, odd_feed_root, landing, waves=2, reverse=True):
            land()
            start(spark, landing, out, ck, max_files_per_trigger=2).awaitTermination()
        assert _multiset(read(spark, out)) == _multiset(want), start.__name__


def test_unanswered_alerts(spark, odd_feed_root, tmp_path):
    landing, ck, out = str(tmp_path / "land"), str(tmp_path / "ck"), str(tmp_path / "out")
    for land in _land(spark, odd_feed_root, landing, waves=2):
        land()
        live.start_unanswered_alerts(spark, landing, out, ck).awaitTermination()
    msgs, _, _ = feed.route_feed(tables.feed(spark, odd_feed_root))
    want = {}
    rows = msgs.select("orderId", "senderAppType", "messageSentTime").collect()
    by_order = {}
    for r in rows:
        by_order.setdefault(r.orderId, []).append(r)
    for oid, rs in by_order.items():
        cust = [r.messageSentTime for r in rs if r.senderAppType and "Customer" in r.senderAppType and r.messageSentTime]
        cour = [r.messageSentTime for r in rs if r.senderAppType and "Courier" in r.senderAppType and r.messageSentTime]
        if not cust:
            continue
        c = min(cust)
        import datetime as dt

        due = c + dt.timedelta(seconds=300)
        if not any(t <= due for t in cour):
            want[oid] = (c, due)
    got = {r.order_id: (r.first_customer_message, r.due_at) for r in live.read_unanswered_alerts(spark, out).collect()}
    assert got == want


def test_published_rows_stream_back_into_equal_tables(spark, sf001, tmp_path):
    watched, ck, target = str(tmp_path / "watched"), str(tmp_path / "ck"), str(tmp_path / "wh")
    storage.stream_publish(spark, sf001, watched, rows_per_file=200)
    stream_ingest.start_feed_ingest(spark, watched, target, ck, max_files_per_trigger=3, fmt="text").awaitTermination()
    assert _multiset(warehouse.read(spark, target, MESSAGES_TABLE)) == _multiset(tables.messages(spark, sf001))
    assert _multiset(warehouse.read(spark, target, ORDERS_TABLE)) == _multiset(tables.orders(spark, sf001))


def test_state_has_few_parts_however_many_a_shuffle_has(spark, odd_feed_root, tmp_path):
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    tables.feed(spark, odd_feed_root).limit(50).coalesce(1).write.parquet(landing)
    key, old = "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(key, "100")
    try:
        live.start_windowed_volume(spark, landing, out, checkpoint).awaitTermination()
        assert spark.conf.get(key) == "100"
    finally:
        spark.conf.set(key, old)
    parts = [p for p in (tmp_path / "checkpoint/state/0").iterdir() if p.name.isdigit()]
    assert 0 < len(parts) <= 3 * spark.sparkContext.defaultParallelism < 100
