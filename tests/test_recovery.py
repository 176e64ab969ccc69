"""Quarantined payloads: what is recovered, once, and what stays."""

from collections import Counter

import pytest

import brute
from helpers import _norm
from parley.plans import feed, recovery
from parley.schemas import MESSAGES_TABLE, ORDERS_TABLE, QUARANTINE_TABLE
from parley.sources import tables, warehouse

RECORD = '{"orderId":5,"customerId":7,"messageSentTime":"2025-02-01T10:00:00Z","note":"a } \\" ] { \\\\","x":{"y":[{}]}}'
# Made-up damaged payloads.
DAMAGED = [
    f"[{RECORD}]", f"{RECORD}}}", f"\x00{RECORD}", f"[[ \n{RECORD}\x00 ]}}\r\n}}", RECORD[:-1], RECORD[:-2], f"{RECORD},", f"{RECORD}{RECORD}",
    f"x{RECORD}", f"{{{RECORD}", "[]", "", "}", "[", "[}", '{"a"}}', "{}}", "[{}", '["a"]', "[1]", "{'orderId':5}]", '[{"orderId":5,"cityCode":"LIS"}',
    '[{"orderId":"x","customerId":7}', '[{"orderId":5}', '{"a":"' + "\\n" * 50_000 + '"}}', "{" * 3000 + "}" * 3000,
]


def _inner(value):
    text = value.lstrip("\x00 \t\n\r[")
    ends = [i + 1 for i, c in enumerate(text) if c == "}" and not text[i + 1 :].strip("\x00 \t\n\r]}")]
    whole = [text[:e] for e in ends[:200] if not brute.decode(text[:e])[0]]
    return whole[0] if whole else None


def _want(value, reason):
    inner = _inner(value) if reason == "malformed" else None
    passes = inner is not None and brute.route(inner)[2] is None
    return "recovered" if passes else "kept", inner


def _multiset(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def test_damaged_payloads(spark):
    rows = spark.createDataFrame(list(enumerate(DAMAGED)), "event_seq long, value string")
    _, _, rejects = feed.route_feed(rows)
    got = {r.event_seq: (r.outcome, r.repaired_value) for r in recovery.judge(rejects).collect()}
    for i, value in enumerate(DAMAGED[:-1]):
        assert got[i] == _want(value, brute.route(value)[2]), value[:80]
    assert got[len(DAMAGED) - 1] == ("kept", None)  # nested deeper than the decoder goes, and no record either


@pytest.mark.parametrize("stopped", [False, True])
def test_recovered_rows_are_appended_once(spark, odd_dir, tmp_path, monkeypatch, stopped):
    target = str(tmp_path / "wh")
    extra = spark.createDataFrame([(10**12 + i, v) for i, v in enumerate(DAMAGED[:9])], "event_seq long, value string")
    feed.ingest_feed(tables.feed(spark, odd_dir).select("event_seq", "value").unionByName(extra), target, "b")
    read = lambda table: _multiset(warehouse.read(spark, target, table))
    rejects, msgs, ords = warehouse.read(spark, target, QUARANTINE_TABLE).collect(), read(MESSAGES_TABLE), read(ORDERS_TABLE)
    if stopped:
        with monkeypatch.context() as stop:
            stop.setattr(recovery.ingest, "order_rows", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
            with pytest.raises(KeyboardInterrupt):
                recovery.recover_quarantined(spark, target)
    want = {r.event_seq: (r.reason, *_want(r.value, r.reason)) for r in rejects}
    for r in rejects:
        outcome, inner = _want(r.value, r.reason)
        if outcome == "recovered":
            m, o, _ = brute.route(inner)
            msgs.update([tuple(_norm(x) for x in m)] if m else [])
            ords.update([o] if o else [])
    for _ in range(2):
        got = recovery.recover_quarantined(spark, target).collect()
        assert {r.event_seq: (r.reason, r.outcome, r.repaired_value) for r in got} == want and len(got) == len(rejects)
        assert (read(MESSAGES_TABLE), read(ORDERS_TABLE)) == (msgs, ords)
    left = {r.event_seq for r in warehouse.read(spark, target, QUARANTINE_TABLE).collect()}
    assert left == {s for s, (_, outcome, _) in want.items() if outcome == "kept"} != set(want)
