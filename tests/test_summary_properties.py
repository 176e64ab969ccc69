"""Property test: the summary equals a direct implementation of its rules on random tables."""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from parley.operators.summary import summarize
from parley.schemas import MESSAGE_SCHEMA, ORDER_SCHEMA

# Made-up values: a few orders, senders with and without roles, ties in time.
SENDERS = [None, "", "Courier iOS", "Customer Web", "Courier Customer Desk", "courier lower", "Support Agent"]
STAGES = [None, "N/A", "ACCEPTED", "DELIVERED", "pending"]
CITIES = [None, "AMS", "BER", " ams"]
BASE = dt.datetime(2025, 2, 1, 10, 0, 0)
TIMES = [None] + [BASE + dt.timedelta(seconds=s, microseconds=us) for s, us in [(0, 0), (0, 0), (1, 500000), (75, 1), (3600, 0)]]

message = st.tuples(
    st.sampled_from(SENDERS), st.sampled_from([True, False, None]), st.integers(1, 4),
    st.sampled_from(STAGES), st.sampled_from(TIMES),
)
order = st.tuples(st.sampled_from(CITIES), st.integers(1, 5))


def _role(s, word):
    return s is not None and word in s


def expected(messages, orders):
    by_order = defaultdict(list)
    for m in messages:
        by_order[m[2]].append(m)
    weights = defaultdict(int)
    for city, oid in orders:
        weights[(oid, city)] += 1
    out = {}
    for (oid, city), k in weights.items():
        ms = by_order.get(oid)
        if not ms:
            continue
        times = [m[4] for m in ms if m[4] is not None]
        cour = [m[4] for m in ms if _role(m[0], "Courier") and m[4] is not None]
        cust = [m[4] for m in ms if _role(m[0], "Customer") and m[4] is not None]
        flagged = [m[0] for m in ms if m[1] is True and (_role(m[0], "Courier") or _role(m[0], "Customer"))]
        starter = min(flagged) if flagged else None
        label = "Unknown" if starter is None else ("Customer" if "Customer" in starter else "Courier")
        fc, fu = (min(cour) if cour else None), (min(cust) if cust else None)
        delay = None
        if fc is not None and fu is not None:
            d = abs(fu - fc)
            delay = d.days * 86400 + d.seconds
        last = max(ms, key=lambda m: (m[4] is not None, m[4] or BASE, m[3] is not None, m[3] or ""))
        out[(oid, city)] = (
            fc, fu,
            k * sum(_role(m[0], "Courier") for m in ms), k * sum(_role(m[0], "Customer") for m in ms),
            label, min(times) if times else None, delay, max(times) if times else None, last[3],
        )
    return out


def _full_message(m):
    sender, flag, oid, stage, ts = m
    return (sender, 7, 8, 9, flag, oid, stage, 10, ts)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(message, max_size=14), st.lists(order, max_size=8))
def test_summary_matches_rules(spark, messages, orders):
    m = spark.createDataFrame([_full_message(x) for x in messages], MESSAGE_SCHEMA)
    o = spark.createDataFrame(orders, ORDER_SCHEMA)
    got = {(r[0], r[1]): tuple(r[2:]) for r in summarize(m, o).collect()}
    assert got == expected(messages, orders)
    again = {(r[0], r[1]): tuple(r[2:]) for r in summarize(m.repartition(3), o.repartition(2)).collect()}
    assert again == got
