"""The Spark decode, typing and routing agree with a pure-Python implementation."""

from collections import Counter

import pytest

import brute
from helpers import _norm
from parley.plans import feed as plans
from parley.sources import tables


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def feed_rows(spark, root):
    return [(r.event_seq, r.value) for r in tables.feed(spark, root).select("event_seq", "value").collect()]


def test_json_decode(spark, root, feed_rows):
    want = Counter()
    for seq, v in feed_rows:
        malformed, keys, f = brute.decode(v)
        row = (seq, malformed, tuple(keys) if keys is not None else None)
        row += tuple((f or {}).get(k) for k in brute.KNOWN)
        want[row] += 1
    got = Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in plans.json_decode(spark, root).collect())
    assert got == want


def test_schema_apply(spark, root, feed_rows):
    want = Counter()
    for seq, v in feed_rows:
        malformed, keys, f = brute.decode(v)
        if malformed:
            want[(seq,) + (None,) * 10 + (None,)] += 1
            continue
        ty = [brute.typed(k, f[k]) for k in brute.KNOWN]
        bad = tuple(sorted(k for k, t in zip(brute.KNOWN, ty) if f[k] is not None and t is None))
        want[(seq,) + tuple(_norm(t) for t in ty) + (bad,)] += 1
    got = Counter(tuple(_norm(x) for x in r) for r in plans.schema_apply(spark, root).collect())
    assert got == want


def test_routes_and_rejects(spark, root, feed_rows):
    deliveries = dict(feed_rows)
    msgs, ords, rej = Counter(), Counter(), Counter()
    for seq, v in deliveries.items():
        m, o, reason = brute.route(v)
        if m:
            msgs[tuple(_norm(x) for x in m)] += 1
        if o:
            ords[o] += 1
        if reason:
            rej[(seq, v, reason)] += 1
    got_m, got_o, got_r = plans.route_feed(tables.feed(spark, root))
    assert Counter(tuple(_norm(x) for x in r) for r in got_m.collect()) == msgs
    assert Counter(tuple(r) for r in got_o.collect()) == ords
    assert Counter(tuple(r) for r in got_r.collect()) == rej


def test_single_expression_check_agrees_with_staged_decode(spark, root):
    from pyspark.sql import functions as F

    from parley.functions import payload

    feed = tables.feed(spark, root).select("event_seq", "value")
    staged = payload.decode_frame(feed).select("event_seq", "malformed")
    single = feed.select("event_seq", payload.strict_object_text(F.col("value")).isNull().alias("malformed"))
    assert Counter(map(tuple, staged.collect())) == Counter(map(tuple, single.collect()))
