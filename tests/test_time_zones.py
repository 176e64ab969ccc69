"""Dates, hours and windows are UTC whatever the session time zone."""

from collections import Counter

import pytest

from helpers import _norm
from parley.plans import analytics, feed, summary

JOBS = [
    summary.city_daily_chat_stats, summary.conversation_summary, analytics.hourly_message_volume,
    analytics.sliding_message_volume, analytics.courier_daily_workload, analytics.approx_distinct_customers,
    feed.late_arrival_report, feed.duplicate_delivery_report, feed.feed_quality_by_hour, feed.schema_apply,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_in_any_session_zone(spark, sf001, job):
    key = "spark.sql.session.timeZone"
    old = spark.conf.get(key)
    try:
        spark.conf.set(key, "UTC")
        utc = Counter(tuple(_norm(x) for x in r) for r in job(spark, sf001).collect())
        spark.conf.set(key, "Pacific/Kiritimati")
        far = Counter(tuple(_norm(x) for x in r) for r in job(spark, sf001).collect())
    finally:
        spark.conf.set(key, old)
    assert far == utc
