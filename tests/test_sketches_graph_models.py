"""Approximate, sampled, graph and model jobs checked against exact or brute-force answers."""

import math

import pytest
from pyspark.sql import functions as F

from parley.operators import activity, graph, models, sketches
from parley.operators.summary import summarize
from parley.operators.summary_reports import approx_delay_quantiles, response_delay_by_city
from parley.sources import tables


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def root(request):
    return request.getfixturevalue(request.param)


def test_heavy_orders_bounds(spark, root):
    m = tables.messages(spark, root)
    n = m.count()
    exact = {r.orderId: r["count"] for r in m.groupBy("orderId").count().collect()}
    got = {r.order_id: r.est_messages for r in sketches.approx_heavy_orders(m.repartition(6)).collect()}
    for oid, c in exact.items():
        if c >= 0.01 * n:
            assert oid in got
        if c < 0.005 * n:
            assert oid not in got
    for oid, est in got.items():
        assert abs(est - exact[oid]) <= 0.005 * n


def test_heavy_orders_with_many_small_batches(spark):
    # Made-up ids: one order holds 30 percent, the rest are spread thin.
    rows = [(7,)] * 3000 + [(i,) for i in range(100, 7100)]
    m = spark.createDataFrame(rows, "orderId long").repartition(4)
    got = {r.order_id: r.est_messages for r in sketches.approx_heavy_orders(m, counters=20).collect()}
    assert set(got) == {7} and abs(got[7] - 3000) <= 10000 / 21


def test_sample_keeps_whole_orders_and_ignores_partitioning(spark, root):
    m = tables.messages(spark, root)
    a = sketches.sampled_conversations(m, 0.2, seed=5)
    b = sketches.sampled_conversations(m.repartition(3).orderBy(F.rand(1)), 0.2, seed=5)
    ids_a = {r.orderId for r in a.select("orderId").distinct().collect()}
    assert ids_a == {r.orderId for r in b.select("orderId").distinct().collect()}
    full = m.where(F.col("orderId").isin(list(ids_a))).count()
    assert a.count() == full
    n_orders = m.select("orderId").distinct().count()
    sd = math.sqrt(n_orders * 0.2 * 0.8)
    assert abs(len(ids_a) - 0.2 * n_orders) <= 4 * sd


def test_approx_distinct_within_error(spark, root):
    m = tables.messages(spark, root)
    got = {r.day: r for r in activity.approx_distinct_customers(m).collect()}
    from parley.functions import timeutil

    exact = m.where(F.col("messageSentTime").isNotNull()).groupBy(timeutil.utc_date("messageSentTime").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("customerId").alias("c"), F.countDistinct("orderId").alias("o")
    ).collect()
    for e in exact:
        g = got[e.day]
        assert g.n_messages == e.n
        for est, true in ((g.approx_customers, e.c), (g.approx_orders, e.o)):
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


def test_approx_quantiles_within_rank_error(spark, root):
    s = summarize(tables.messages(spark, root), tables.orders(spark, root))
    delays = {}
    for r in s.where(F.col("first_responsetime_delay_seconds").isNotNull()).collect():
        delays.setdefault(r.city_code, []).append(r.first_responsetime_delay_seconds)
    exact = {r.city_code: r for r in response_delay_by_city(s).collect()}
    for r in approx_delay_quantiles(s).collect():
        ds = sorted(delays[r.city_code])
        n = len(ds)
        assert r.n_answered == n == exact[r.city_code].n_answered
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in ds
            share = sum(1 for d in ds if d <= v) / n
            assert q - 0.01 - 1e-9 <= share or ds.index(v) == 0
            assert sum(1 for d in ds if d < v) / n <= q + 0.01 + 1e-9


def _components_brute(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for cu, co in pairs:
        a, b = find(("customer", cu)), find(("courier", co))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        cid = min(i for role, i in members if role == "customer")
        for node in members:
            out[node] = (cid, len(members))
    return out


def test_components_match_union_find(spark, root):
    m = tables.messages(spark, root)
    pairs = [(r.customerId, r.courierId) for r in m.where(F.col("courierId").isNotNull()).select(
        "customerId", "courierId").distinct().collect()]
    want = _components_brute(pairs)
    got = {(r.node_role, r.node_id): (r.component_id, r.component_size) for r in graph.customer_courier_components(m).collect()}
    assert got == want


def test_components_on_a_long_chain(spark):
    # Made-up ids: a path customer 1 - courier 1 - customer 2 - courier 2 - ... needs many rounds.
    rows = []
    for i in range(1, 40):
        rows.append((i, i))
        rows.append((i + 1, i))
    df = spark.createDataFrame([(cu, co) for cu, co in rows], "customerId long, courierId long")
    got = graph.customer_courier_components(df).collect()
    assert {r.component_id for r in got} == {1} and {r.component_size for r in got} == {79}


def test_models_beat_constant_baselines_on_held_out_rows(spark, sf01):
    m, o = tables.messages(spark, sf01), tables.orders(spark, sf01)
    delay = models.response_delay_model(m, o).collect()
    logs = [(math.log1p(r.actual_delay_seconds), math.log1p(max(r.predicted_delay_seconds, 0))) for r in delay]
    mean = sum(a for a, _ in logs) / len(logs)
    model_err = sum((a - p) ** 2 for a, p in logs)
    const_err = sum((a - mean) ** 2 for a, _ in logs)
    assert len(delay) > 100 and model_err <= const_err * 1.05
    risk = models.cancellation_risk_model(m, o).collect()
    rate = sum(r.ended_bad for r in risk) / len(risk)
    brier = sum((r.risk - r.ended_bad) ** 2 for r in risk)
    const = sum((rate - r.ended_bad) ** 2 for r in risk)
    assert len(risk) > 100 and brier <= const * 1.05


def test_training_rows_per_task_do_not_grow_with_the_table(spark, monkeypatch):
    rows = spark.range(3000).select(F.col("id").alias("order_id"), F.lit("A").alias("city_code")).coalesce(1)
    assert models._spread(rows).rdd.getNumPartitions() == 1  # few rows stay as they are
    monkeypatch.setattr(models, "ROWS_PER_TASK", 100)
    sizes = models._spread(rows).rdd.glom().map(len).collect()
    assert sum(sizes) == 3000 and max(sizes) < 200
