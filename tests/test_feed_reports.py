"""Feed monitoring reports agree with pure-Python recomputations."""

from collections import defaultdict

import pytest

import brute
from helpers import _norm
from parley.plans import feed as plans
from parley.sources import tables


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(spark, root):
    return [(r.event_seq, _norm(r.publish_time), r.value) for r in tables.feed(spark, root).collect()]


def _deliveries(rows):
    return {seq: (t, v) for seq, t, v in rows}


def test_schema_drift(spark, root, rows):
    groups = defaultdict(list)
    for seq, (t, v) in _deliveries(rows).items():
        malformed, keys, _ = brute.decode(v)
        if not malformed:
            groups[tuple(sorted(set(keys)))].append(t)
    want = {
        ks: (len(ts), tuple(sorted(k for k in ks if k not in brute.KNOWN)), min(ts), max(ts)) for ks, ts in groups.items()
    }
    got = {tuple(r.key_set): (r.n_deliveries, tuple(r.unknown_keys), _norm(r.first_seen), _norm(r.last_seen))
           for r in plans.feed_schema_drift(spark, root).collect()}
    assert got == want


def test_quality_by_hour(spark, root, rows):
    want = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for seq, (t, v) in _deliveries(rows).items():
        hour = t.replace(minute=0, second=0, microsecond=0)
        m, o, reason = brute.route(v)
        c = want[hour]
        c[0] += 1
        c[1] += m is not None
        c[2] += o is not None
        c[3] += reason == "malformed"
        c[4] += reason == "bad_type"
        c[5] += reason == "unrouted"
    got = {_norm(r.hour_start): list(r)[1:] for r in plans.feed_quality_by_hour(spark, root).collect()}
    assert got == {k: v for k, v in want.items()}


def test_late_arrivals(spark, root, rows):
    want = defaultdict(list)
    for seq, (t, v) in _deliveries(rows).items():
        m, _, _ = brute.route(v)
        if m is None or m[8] is None:
            continue
        diff = t - m[8]
        micros = diff.days * 86_400_000_000 + diff.seconds * 1_000_000 + diff.microseconds
        late = int(micros / 1_000_000) if micros >= 0 else -int(-micros / 1_000_000)
        want[t.date()].append(late)
    expect = {
        d: (len(ls), sum(x > 3600 for x in ls), sum(x > 86400 for x in ls), sum(x < 0 for x in ls), max(ls))
        for d, ls in want.items()
    }
    got = {r.publish_date: tuple(list(r)[1:]) for r in plans.late_arrival_report(spark, root).collect()}
    assert got == expect


def test_duplicate_deliveries(spark, root, rows):
    first_seq = {}
    for seq, t, v in rows:
        first_seq[v] = min(first_seq.get(v, seq), seq)
    per_date = defaultdict(lambda: [0, set(), 0])
    for seq, t, v in rows:
        per_date[t.date()][0] += 1
        per_date[t.date()][1].add(seq)
    for seq, (t, v) in _deliveries(rows).items():
        if seq > first_seq[v]:
            per_date[t.date()][2] += 1
    want = {d: (n, len(s), n - len(s), r) for d, (n, s, r) in per_date.items()}
    got = {r.publish_date: tuple(list(r)[1:]) for r in plans.duplicate_delivery_report(spark, root).collect()}
    assert got == want
