"""Finished conversations move to files without losing or doubling a row."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import _norm
from parley.operators.summary import summarize
from parley.plans import archival
from parley.schemas import MESSAGES_TABLE, ORDERS_TABLE
from parley.sources import tables, warehouse

CUTOFF = dt.datetime(2025, 3, 15, tzinfo=dt.timezone.utc)


def _multiset(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def test_rows_move_once_even_after_a_stop(spark, odd_dir, tmp_path, monkeypatch):
    target, exports = str(tmp_path / "wh"), str(tmp_path / "exports")
    messages, orders = tables.messages(spark, odd_dir), tables.orders(spark, odd_dir)
    for part in range(2):
        warehouse.append(messages.where(f"orderId % 2 = {part}"), target, MESSAGES_TABLE, f"m{part}")
    warehouse.append(orders, target, ORDERS_TABLE, "o")
    newest = {}
    for r in messages.collect():
        if r.messageSentTime:
            newest[r.orderId] = max(newest.get(r.orderId, r.messageSentTime), r.messageSentTime)
    limit = spark.createDataFrame([(CUTOFF,)], "t timestamp").first().t
    finished = [o for o, t in newest.items() if t < limit]
    gone = F.col("orderId").isin(finished)

    replace, calls = warehouse._replace, []

    def stopped(*args):  # after the messages have moved and the order rows are written, but not taken out
        calls.append(args[2])
        if args[2] == ORDERS_TABLE:
            raise KeyboardInterrupt
        replace(*args)

    with monkeypatch.context() as stop:
        stop.setattr(warehouse, "_replace", stopped)
        with pytest.raises(KeyboardInterrupt):
            archival.archive_conversations(spark, target, exports, CUTOFF)
    assert calls == [MESSAGES_TABLE, ORDERS_TABLE]
    assert archival.archive_conversations(spark, target, exports, CUTOFF).isEmpty()  # completes the first run, finds no more

    for table, before in ((MESSAGES_TABLE, messages), (ORDERS_TABLE, orders)):
        assert _multiset(archival.archived(spark, target, exports, table)) == _multiset(before.where(gone)), table
        assert _multiset(warehouse.read(spark, target, table)) == _multiset(before.where(~gone)), table
    assert finished and not messages.where(~gone).isEmpty()
    left = summarize(warehouse.read(spark, target, MESSAGES_TABLE), warehouse.read(spark, target, ORDERS_TABLE))
    assert _multiset(left) == _multiset(summarize(messages, orders).where(~F.col("order_id").isin(finished)))

    late = messages.where(gone).limit(1)  # a late message of a moved order is a new row, which the next run moves
    warehouse.append(late, target, MESSAGES_TABLE, "late")
    again = archival.archive_conversations(spark, target, exports, dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc))
    assert not _multiset(late) - _multiset(again)
    old = messages.where("messageSentTime < timestamp'2100-01-01'").select("orderId").distinct()
    timed = messages.join(old, "orderId", "left_semi").count()
    assert archival.archived(spark, target, exports, MESSAGES_TABLE).count() == timed + 1
