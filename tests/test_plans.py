"""Physical plans: built-in expressions only, and one scan of the messages for the summary."""

import pytest

from parley.plans import analytics, conversation, feed, steps, summary
from parley.sources import tables
from parley.streaming import live

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = [
    summary.conversation_summary, summary.unique_conversations, summary.first_sender_by_time,
    summary.response_delay_by_city, summary.city_daily_chat_stats, summary.summary_city_rollup,
    conversation.stage_transition_counts, conversation.conversation_sessions, conversation.turn_taking,
    conversation.conversation_transcript_pages, analytics.active_conversations_per_minute,
    analytics.courier_concurrent_chats, analytics.message_validation, analytics.top_couriers_by_city,
    feed.json_decode, feed.schema_apply, feed.feed_schema_drift, feed.duplicate_delivery_report,
    steps.message_recency_rank,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_summary_scans_messages_once(spark, sf001):
    df = summary.conversation_summary(spark, sf001)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]  # adaptive plans print both forms
    assert final.count("chat_messages.parquet") == 1, final


@pytest.mark.parametrize("job", [conversation.conversation_sessions, analytics.active_conversations_per_minute], ids=lambda j: j.__name__)
def test_sequences_read_the_messages_at_most_three_times(spark, sf001, job):
    plan = _plan(job(spark, sf001))  # before adaptive execution, which would drop repeated reads
    assert 1 <= plan.count("chat_messages.parquet") <= 3, plan


def _live_messages(spark, folder):
    return live.accepted_messages(tables.feed(spark, folder))


@pytest.mark.parametrize("job", [_live_messages, feed.late_arrival_report, summary.summary_history], ids=lambda j: j.__name__)
def test_filters_do_not_parse_payloads_again(spark, sf001, job):
    filters = [line for line in _plan(job(spark, sf001)).splitlines() if "Filter " in line]
    assert filters and not any("from_json" in line for line in filters)


def test_history_reads_the_feed_decoded(spark, sf001):
    plan = _plan(summary.summary_history(spark, sf001))
    assert "from_json" not in plan and "chat_feed.parquet" not in plan
