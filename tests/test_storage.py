"""Round trips and idempotence of the storage jobs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import _norm
from parley.operators import ingest
from parley.operators.summary import summarize
from parley.plans import feed, incremental, storage
from parley.schemas import MESSAGE_COLUMNS, MESSAGES_TABLE, ORDER_COLUMNS, ORDERS_TABLE
from parley.sources import tables, warehouse


def _multiset(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def _stored(spark, root, target):
    """A warehouse that holds the chat tables of ``root``."""
    warehouse.append(tables.messages(spark, root), target, MESSAGES_TABLE, "stored")
    warehouse.append(tables.orders(spark, root), target, ORDERS_TABLE, "stored")
    return target


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_export_then_decode_is_lossless(spark, request, tmp_path, folder):
    root = request.getfixturevalue(folder)
    lines = storage.jsonl_export(spark, root, str(tmp_path / "export"))
    typed = ingest.typed_view(ingest.apply_schema(ingest.decode(lines)), "table_name")
    assert typed.where(F.size("bad_fields") > 0).count() == 0
    msgs = typed.where(F.col("table_name") == MESSAGES_TABLE).select(*MESSAGE_COLUMNS)
    ords = typed.where(F.col("table_name") == ORDERS_TABLE).select(*ORDER_COLUMNS)
    assert _multiset(msgs) == _multiset(tables.messages(spark, root))
    assert _multiset(ords) == _multiset(tables.orders(spark, root))


def test_create_if_needed_keeps_existing_tables(spark, sf001, tmp_path):
    target = str(tmp_path / "wh")
    first = storage.create_if_needed(spark, sf001, target).collect()
    assert [(r.table_name, r.position, r.column_name, r.data_type) for r in first][:3] == [
        ("chat_messages", 1, "senderAppType", "string"), ("chat_messages", 2, "courierId", "bigint"),
        ("chat_messages", 3, "fromId", "bigint"),
    ]
    warehouse.append(tables.orders(spark, sf001), target, ORDERS_TABLE, "b1")
    before = warehouse.read(spark, target, ORDERS_TABLE).count()
    second = storage.create_if_needed(spark, sf001, target).collect()
    assert first == second
    assert warehouse.read(spark, target, ORDERS_TABLE).count() == before > 0


def test_batch_ingest_rerun_does_not_duplicate(spark, sf001, tmp_path):
    target = str(tmp_path / "wh")
    raw = tables.feed(spark, sf001)
    feed.ingest_feed(raw, target, batch_id="b1")
    n = warehouse.read(spark, target, MESSAGES_TABLE).count()
    feed.ingest_feed(raw, target, batch_id="b1")
    assert warehouse.read(spark, target, MESSAGES_TABLE).count() == n
    msgs, _, _ = feed.route_feed(raw)
    assert _multiset(warehouse.read(spark, target, MESSAGES_TABLE)) == _multiset(msgs)


def test_compaction_drops_only_exact_repeats_and_rerun_is_noop(spark, odd_dir, tmp_path):
    target = str(tmp_path / "wh")
    warehouse.ensure_chat_tables(spark, target)
    warehouse.append(tables.messages(spark, odd_dir), target, MESSAGES_TABLE, "stored")
    once = storage.compact_messages(spark, target)
    assert _multiset(once) == Counter(set(_multiset(tables.messages(spark, odd_dir)).elements()))
    again = storage.compact_messages(spark, target)
    assert _multiset(again) == _multiset(once)


def test_partitioned_export_rerun_keeps_contents(spark, sf001, tmp_path):
    target = str(tmp_path / "by_date")
    a = _multiset(storage.summary_partitioned_export(spark, sf001, target))
    b = _multiset(storage.summary_partitioned_export(spark, sf001, target))
    assert a == b
    assert sum(a.values()) == summarize(tables.messages(spark, sf001), tables.orders(spark, sf001)).count()


def test_view_sees_later_appends(spark, sf001, tmp_path):
    paths = [str(tmp_path / t) for t in (MESSAGES_TABLE, ORDERS_TABLE)]
    msgs, ords, _ = feed.route_feed(tables.feed(spark, sf001))
    for df, path in zip((tables.messages(spark, sf001), tables.orders(spark, sf001)), paths):
        df.write.parquet(path)
    storage.register_summary_view(spark, *paths)
    before = spark.table("customer_courier_conversations").count()
    for df, path in zip((msgs, ords), paths):
        df.write.mode("append").parquet(path)
    after = _multiset(spark.table("customer_courier_conversations"))
    want = _multiset(summarize(*[spark.read.parquet(p) for p in paths]))
    assert after == want and sum(after.values()) != before


def test_upsert_equals_recompute_after_every_batch_and_rerun(spark, sf001, tmp_path):
    target = str(tmp_path / "wh")
    warehouse.ensure_chat_tables(spark, target)
    warehouse.append(tables.messages(spark, sf001), target, MESSAGES_TABLE, "stored")
    warehouse.append(tables.orders(spark, sf001), target, ORDERS_TABLE, "stored")
    incremental.build_summary_table(spark, target)
    parts = incremental.split_feed(tables.feed(spark, sf001), 3)
    for i, part in enumerate(parts):
        incremental.upsert_batch(spark, part, target, f"u{i}")
        if i == 1:  # a batch repeated after a stop changes nothing
            incremental.upsert_batch(spark, part, target, f"u{i}")
        full = summarize(warehouse.read(spark, target, MESSAGES_TABLE), warehouse.read(spark, target, ORDERS_TABLE))
        assert _multiset(incremental.read_summary_table(spark, target)) == _multiset(full)


def test_upsert_survives_a_stop_between_its_writes(spark, sf001, tmp_path, monkeypatch):
    target = _stored(spark, sf001, str(tmp_path / "wh"))
    incremental.build_summary_table(spark, target)
    before = _multiset(incremental.read_summary_table(spark, target))
    batch = tables.feed(spark, sf001).where("event_seq % 2 = 0")
    with monkeypatch.context() as stop:
        stop.setattr(incremental.latest, "put", lambda *a, **k: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            incremental.upsert_batch(spark, batch, target, "u")
    assert _multiset(incremental.read_summary_table(spark, target)) == before
    incremental.upsert_batch(spark, batch, target, "u")
    full = summarize(warehouse.read(spark, target, MESSAGES_TABLE), warehouse.read(spark, target, ORDERS_TABLE))
    assert _multiset(incremental.read_summary_table(spark, target)) == _multiset(full) != before


def test_a_small_upsert_writes_little(spark, sf01, tmp_path):
    target = _stored(spark, sf01, str(tmp_path / "wh"))
    incremental.build_summary_table(spark, target)
    (whole,) = warehouse.manifest(spark, target, incremental.SUMMARY_TABLE).parts.values()
    few = tables.feed(spark, sf01).orderBy("event_seq").limit(20)
    incremental.upsert_batch(spark, few, target, "few")
    written = min(warehouse.manifest(spark, target, incremental.SUMMARY_TABLE).parts.values())
    assert written < whole / 10
    full = summarize(warehouse.read(spark, target, MESSAGES_TABLE), warehouse.read(spark, target, ORDERS_TABLE))
    assert _multiset(incremental.read_summary_table(spark, target)) == _multiset(full)


def test_a_batch_that_arrives_during_compaction_is_kept_and_a_rerun_adds_nothing(spark, sf001, tmp_path, monkeypatch):
    target, batch = _stored(spark, sf001, str(tmp_path / "wh")), tables.feed(spark, sf001)
    feed.ingest_feed(batch.where("event_seq % 2 = 0"), target, batch_id="before")
    once = set(_multiset(warehouse.read(spark, target, MESSAGES_TABLE)))
    write, late = warehouse._write_part, []

    def while_writing(*args):
        part = write(*args)
        if not late:
            late.append(1)
            feed.ingest_feed(batch.where("event_seq % 2 = 1"), target, batch_id="meanwhile")
        return part

    monkeypatch.setattr(warehouse, "_write_part", while_writing)
    storage.compact_messages(spark, target)
    arrived = _multiset(feed.route_feed(batch.where("event_seq % 2 = 1"))[0])
    want = Counter(once) + arrived
    assert late and arrived and _multiset(warehouse.read(spark, target, MESSAGES_TABLE)) == want
    for name, rest in (("before", 0), ("meanwhile", 1)):
        feed.ingest_feed(batch.where(f"event_seq % 2 = {rest}"), target, batch_id=name)
    assert _multiset(warehouse.read(spark, target, MESSAGES_TABLE)) == want


def test_changes_after_ingest(spark, sf001, tmp_path):
    target = str(tmp_path / "wh")
    warehouse.ensure_chat_tables(spark, target)
    warehouse.append(tables.messages(spark, sf001), target, MESSAGES_TABLE, "stored")
    warehouse.append(tables.orders(spark, sf001), target, ORDERS_TABLE, "stored")
    before = {(r.order_id, r.city_code): tuple(r) for r in summarize(
        warehouse.read(spark, target, MESSAGES_TABLE), warehouse.read(spark, target, ORDERS_TABLE)).collect()}
    changes = incremental.ingest_and_report_changes(spark, tables.feed(spark, sf001), target).collect()
    after = {(r.order_id, r.city_code): tuple(r) for r in summarize(
        warehouse.read(spark, target, MESSAGES_TABLE), warehouse.read(spark, target, ORDERS_TABLE)).collect()}
    want = {k: ("new" if k not in before else "changed") for k, v in after.items() if before.get(k) != v}
    assert {(r.order_id, r.city_code): r.change for r in changes} == want
    assert set(before) <= set(after)


def test_partitioned_export_replaces_only_dates_present(spark, sf001, tmp_path):
    from parley.functions import timeutil

    target = str(tmp_path / "by_date")
    first = _multiset(storage.summary_partitioned_export(spark, sf001, target))
    dates = sorted({row[-1] for row in first if row[-1] is not None})
    redo = dates[len(dates) // 2:]
    # A second folder whose messages cover only the later dates.
    second_dir = str(tmp_path / "later")
    later = tables.messages(spark, sf001).where(timeutil.utc_date("messageSentTime").isin(redo))
    later.write.parquet(f"{second_dir}/chat_messages.parquet")
    tables.orders(spark, sf001).write.parquet(f"{second_dir}/chat_orders.parquet")
    alone = _multiset(storage.summary_partitioned_export(spark, second_dir, str(tmp_path / "alone")))
    written = {row[-1] for row in alone}
    after = _multiset(storage.summary_partitioned_export(spark, second_dir, target))
    want = Counter({row: n for row, n in first.items() if row[-1] not in written})
    want.update(alone)
    assert after == want
    assert written and any(row[-1] not in written for row in first)


def test_catalog_tables_are_created_once(spark, sf001, tmp_path):
    db = "parley_test_catalog"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{tmp_path / 'catalog'}'")
    try:
        first = storage.create_catalog_tables(spark, db).collect()
        assert [(r.column_name, r.data_type) for r in first if r.table_name == "chat_orders"] == [
            ("cityCode", "string"), ("orderId", "bigint"),
        ]
        tables.orders(spark, sf001).write.insertInto(f"{db}.chat_orders")
        n = spark.table(f"{db}.chat_orders").count()
        assert storage.create_catalog_tables(spark, db).collect() == first
        assert spark.table(f"{db}.chat_orders").count() == n > 0
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")


def test_a_payload_key_is_stored_from_its_adoption_on(spark, sf001, tmp_path):
    import brute
    import json

    target, deliveries = _stored(spark, sf001, str(tmp_path / "wh")), tables.feed(spark, sf001)
    before = _multiset(warehouse.read(spark, target, MESSAGES_TABLE))
    assert feed.adopt_message_field(spark, target, "clientVersion")
    assert not feed.adopt_message_field(spark, target, "clientversion")
    feed.ingest_feed(deliveries, target, batch_id="b")
    want = Counter({(*row, None): n for row, n in before.items()})
    for value in dict(deliveries.select("event_seq", "value").collect()).values():
        if message := brute.route(value)[0]:
            want[(*map(_norm, message), brute._text(json.loads(value).get("clientVersion")))] += 1
    assert _multiset(warehouse.read(spark, target, MESSAGES_TABLE)) == want
    assert any(row[-1] for row in want)


def test_parts_staged_together_are_listed_as_one_folder_once_all_are_replaced(spark, tmp_path):
    target, table, n = str(tmp_path / "wh"), "numbers", 16
    rows = spark.range(n).withColumn("number", F.col("id"))
    staged = warehouse.stage(rows, target, table, "w", "number")
    for number in range(8):
        warehouse.append_staged(spark, target, table, staged, "w", number)
    warehouse.merge(spark, target, table)
    assert len(warehouse.manifest(spark, target, table).replaced) == 8  # the others' rows are still to come
    for number in range(8, n):
        warehouse.append_staged(spark, target, table, staged, "w", number)
    warehouse.merge(spark, target, table)
    folder = next(iter(staged[0])).split("/")[0]
    assert folder in warehouse.manifest(spark, target, table).replaced
    assert not any("/" in part for part in warehouse.manifest(spark, target, table).replaced)
    assert sorted(r.id for r in warehouse.read(spark, target, table).collect()) == list(range(n))
