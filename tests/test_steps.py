"""The single steps of ingest and summary against plain Python, row by row."""

from collections import Counter, defaultdict

import pytest

import brute
from helpers import _norm
from parley.plans import conversation, steps
from parley.schemas import MESSAGE_COLUMNS
from parley.sources import tables
from parley.streaming.source import start_landing_copy


@pytest.fixture(scope="module")
def deliveries(spark, odd_dir):
    return {r.event_seq: brute.decode(r.value) for r in tables.feed(spark, odd_dir).collect()}


def _multiset(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def _message(keys, f):
    absent = {"senderAppType": "N/A", "orderStage": "N/A", "chatStartedByMessage": "false"}
    return tuple(f[k] if k in keys else absent.get(k) for k in MESSAGE_COLUMNS)


def test_projections_keep_the_text_that_the_filters_look_at(spark, odd_dir, deliveries):
    valid = {seq: (keys, f) for seq, (malformed, keys, f) in deliveries.items() if not malformed}
    assert _multiset(steps.message_project(spark, odd_dir)) == Counter((seq, *_message(*v)) for seq, v in valid.items())
    city = lambda keys, f: f["cityCode"] if "cityCode" in keys else "N/A"
    assert _multiset(steps.order_project(spark, odd_dir)) == Counter((seq, city(*v), v[1]["orderId"]) for seq, v in valid.items())
    fails = lambda f: any(f[k] is not None and brute.typed(k, f[k]) is None for k in MESSAGE_COLUMNS)
    assert any(fails(f) for _, f in valid.values())


def test_filters(spark, odd_dir, deliveries):
    messages, orders = Counter(), Counter()
    for seq, (malformed, keys, f) in deliveries.items():
        if malformed or f["orderId"] is None:
            continue
        typed = {k: brute.typed(k, f[k]) for k in brute.KNOWN}
        if f["customerId"] is not None:
            messages[seq, all(f[k] is None or typed[k] is not None for k in MESSAGE_COLUMNS)] += 1
        if "cityCode" in keys and f["cityCode"] != "N/A":
            orders[seq, f["cityCode"], typed["orderId"], typed["orderId"] is not None] += 1
    got = steps.message_filter(spark, odd_dir)
    assert _multiset(got.select("event_seq", "message_ok")) == messages
    assert _multiset(steps.order_filter(spark, odd_dir)) == orders


def test_table_scan(spark, odd_dir):
    import pyarrow.parquet as pq

    rows = pq.read_table(f"{odd_dir}/chat_messages.parquet").select(MESSAGE_COLUMNS).to_pylist()
    assert _multiset(steps.table_scan(spark, odd_dir)) == Counter(tuple(_norm(v) for v in r.values()) for r in rows)


def test_landed_deliveries_are_copied_once(spark, odd_dir, tmp_path):
    feed = tables.feed(spark, odd_dir).select("event_seq", "publish_time", "value")
    for part in range(2):  # the second run is a restart
        feed.where(f"event_seq % 2 = {part}").repartition(2).write.parquet(str(tmp_path / "land" / str(part)))
        start_landing_copy(spark, str(tmp_path / "land"), str(tmp_path / "copy"), str(tmp_path / "ck")).awaitTermination()
    assert _multiset(spark.read.parquet(str(tmp_path / "copy"))) == _multiset(feed)


def test_recency(spark, odd_dir):
    by_order = defaultdict(list)
    for r in tables.messages(spark, odd_dir).collect():
        by_order[r.orderId].append(r)
    others = [c for c in MESSAGE_COLUMNS if c not in ("orderId", "messageSentTime", "orderStage")]
    low_first = lambda v: (v is not None, v if v is not None else 0)

    def newest_first(rows):
        rows = sorted(rows, key=lambda r: [low_first(r[c]) for c in others])
        rows = sorted(rows, key=lambda r: low_first(r.orderStage), reverse=True)
        return sorted(rows, key=lambda r: low_first(r.messageSentTime and r.messageSentTime.timestamp()), reverse=True)

    want = Counter((*map(_norm, r), i) for rows in by_order.values() for i, r in enumerate(newest_first(rows), 1))
    assert _multiset(steps.message_recency_rank(spark, odd_dir)) == want
    plan = conversation.order_messages_lookup(spark, odd_dir, [10000007])
    assert {r.recency for r in plan.collect()} == set(range(1, len(by_order[10000007]) + 1))
