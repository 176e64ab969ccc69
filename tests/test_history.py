"""Past states of the summary are the summaries of what had arrived by then."""

from collections import Counter

from pyspark.sql import functions as F

from helpers import _norm
from parley.operators import ingest
from parley.operators.history import summary_versions
from parley.operators.sequence import with_next
from parley.operators.summary import summarize
from parley.plans.summary import summary_history
from parley.schemas import SUMMARY_COLUMNS
from parley.sources import tables


def _multiset(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def test_versions_at_any_time_are_the_summary_then(spark, odd_dir):
    history = summary_history(spark, odd_dir).cache()
    prepared = ingest.prepare(ingest.one_per_delivery(tables.feed(spark, odd_dir))).cache()
    times = sorted(r[0] for r in prepared.select("publish_time").distinct().collect())
    for t in [None, times[0], times[len(times) // 3], times[len(times) // 2], times[-1]]:
        here = (F.col("publish_time") <= F.lit(t)) if t else F.lit(False)
        new = prepared.where(here)
        want = summarize(
            tables.messages(spark, odd_dir).unionByName(ingest.message_rows(new)),
            tables.orders(spark, odd_dir).unionByName(ingest.order_rows(new)),
        )
        begun, over = F.col("valid_from").isNull(), F.lit(False)
        if t:
            begun, over = begun | (F.col("valid_from") <= F.lit(t)), F.coalesce(F.col("valid_to") <= F.lit(t), F.lit(False))
        else:
            over = F.lit(False)
        got = history.where(begun & ~over).select(*SUMMARY_COLUMNS)
        assert _multiset(got) == _multiset(want), t
    keys = history.groupBy("order_id", "city_code", "valid_from").count()
    assert keys.where("count > 1").isEmpty()
    assert history.where("valid_from is not null").count() > 0 and history.where("valid_to <= valid_from").isEmpty()


def test_rows_that_change_nothing_start_no_version(spark):
    at = "timestamp'2025-01-01 00:0{}:00'"
    messages = spark.sql(
        "SELECT * FROM VALUES "
        f"(1L, 'Customer iOS', true, {at.format(1)}, 'NEW', {at.format(1)}),"
        f"(1L, 'Support', false, {at.format(1)}, 'NEW', {at.format(2)}),"  # no side's message, nothing later
        f"(1L, 'Courier iOS', false, {at.format(3)}, null, {at.format(4)}),"
        f"(2L, 'Courier iOS', false, null, null, {at.format(4)})"
        " AS t(orderId, senderAppType, chatStartedByMessage, messageSentTime, orderStage, arrived)"
    )
    orders = spark.sql(
        f"SELECT * FROM VALUES (1L, null, {at.format(3)}), (1L, null, {at.format(4)}), (3L, 'LIS', {at.format(4)}) AS t(orderId, cityCode, arrived)"
    )
    rows = summary_versions(messages, orders).orderBy("valid_from").collect()
    assert [(r.order_id, r.city_code, r.num_messages_customer, r.num_messages_courier) for r in rows] == [(1, None, 1, 0), (1, None, 2, 2)]
    assert [r.valid_from.minute for r in rows] == [3, 4] and rows[0].valid_to == rows[1].valid_from and rows[1].valid_to is None
    assert rows[0].last_message_order_stage == "NEW" and rows[1].last_message_order_stage is None
    assert summary_versions(messages.limit(0), orders).isEmpty() and summary_versions(messages, orders.limit(0)).isEmpty()


def test_next_time_is_found_across_buckets(spark):
    rows = spark.sql(
        "SELECT k, timestamp_seconds(t) AS t FROM VALUES (1, null), (1, 5), (1, 7), (1, 65), (1, 300), (1, 301), (2, 9), (null, 1), (null, 90) AS v(k, t)"
    )
    minute = F.floor(F.unix_seconds("t") / 60)
    found = with_next(rows, ["k"], "t", minute, "later").select("k", F.unix_seconds("t"), F.unix_seconds("later")).collect()
    assert {tuple(r) for r in found} == {
        (1, None, 5), (1, 5, 7), (1, 7, 65), (1, 65, 300), (1, 300, 301), (1, 301, None), (2, 9, None), (None, 1, 90), (None, 90, None),
    }
