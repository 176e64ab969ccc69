"""Decode, route and summarise hand-written payloads covering the edge cases.

All payloads below are made up for the test.
"""

import datetime as dt

import pytest

from parley.functions import payload
from parley.operators import ingest
from parley.operators.summary import summarize

PAYLOADS = [
    '{"orderId":1,"cityCode":"AMS"}',
    '{"orderId":1,"customerId":9,"senderAppType":"Courier iOS","orderStage":"ARRIVED","messageSentTime":"2024-03-01T09:00:02.100Z"}',
    '{"orderId":1,"customerId":9,"senderAppType":"Customer Web","chatStartedByMessage":true,"orderStage":"PENDING","messageSentTime":"2024-03-01T09:00:00.900Z"}',
    '{"orderId":2,"cityCode":"BER"}',
    '{"orderId":2,"cityCode":"BER"}',
    '{"orderId":2,"cityCode":"CAI"}',
    '{"orderId":2,"customerId":9,"senderAppType":"Courier iOS","chatStartedByMessage":true,"orderStage":"DELAYED","messageSentTime":"2024-03-01T09:01:00Z"}',
    '{"orderId":3,"cityCode":null}',
    '{"orderId":3,"customerId":9}',
    '{"orderId":4,"cityCode":"N/A"}',
    '{"orderId":4,"customerId":9,"senderAppType":"Courier iOS","messageSentTime":"2024-03-01T09:02:00Z"}',
    '{"orderId":5,"cityCode":"LON"}',
    '{"orderId":5,"senderAppType":"Courier iOS","messageSentTime":"2024-03-01T09:03:00Z"}',
    '{"orderId":6,"cityCode":"MAD"}',
    '{"orderId":6,"customerId":9,"senderAppType":"Courier iOS","chatStartedByMessage":true,"orderStage":"ACCEPTED","messageSentTime":"2024-03-01T09:04:30Z"}',
    '{"orderId":6,"customerId":9,"senderAppType":"Customer Web","chatStartedByMessage":true,"orderStage":"PENDING","messageSentTime":"2024-03-01T09:04:00Z"}',
    '{"orderId":6,"customerId":9,"senderAppType":"Customer Web","orderStage":"FAILED","messageSentTime":"2024-03-01T09:04:30Z"}',
    '{"orderId":6,"customerId":9,"senderAppType":"Customer Web","orderStage":"RETURNED"}',
    '{"orderId":"7","cityCode":"NYC","customerId":9,"senderAppType":"courier iOS","chatStartedByMessage":true,"orderStage":null,"messageSentTime":"2024-03-01T11:05:00+02:00","extra":1}',
    '{"orderId":8,"cityCode":"PAR"}',
    '{"orderId":8,"customerId":9,"senderAppType":"Courier Customer Desk","chatStartedByMessage":true,"orderStage":"ON_ROUTE","messageSentTime":"2024-03-01T09:06:00Z"}',
    '{"orderId":8,"customerId":9,"senderAppType":"Courier Customer Desk","chatStartedByMessage":true,"orderStage":"ON_ROUTE","messageSentTime":"2024-03-01T09:06:00Z"}',
    '{"orderId":1,"customerId":9,"senderAppType":"Courier iOS","messageSentTime":"soon"}',
    '{"orderId":"x","cityCode":"RIO"}',
    '{"customerId":9,"cityCode":"ROM"}',
    '[{"orderId":1,"cityCode":"SAN"}]',
    '{"orderId":',
]


def T(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def prepared(spark):
    feed = spark.createDataFrame([(i + 1, v) for i, v in enumerate(PAYLOADS)], "event_seq long, value string")
    return ingest.prepare(feed).cache()


def test_routing_counts(prepared):
    assert ingest.message_rows(prepared).count() == 12
    assert ingest.order_rows(prepared).count() == 9
    rejects = {r.event_seq: r.reason for r in ingest.reject_rows(prepared, "event_seq").collect()}
    assert rejects == {
        26: "malformed", 27: "malformed", 23: "bad_type", 24: "bad_type", 10: "unrouted", 13: "unrouted", 25: "unrouted",
    }


def test_defaults_only_for_absent_keys(prepared):
    rows = {(r.orderId, r.messageSentTime): r for r in ingest.message_rows(prepared).collect()}
    absent = rows[(3, None)]
    assert (absent.senderAppType, absent.orderStage, absent.chatStartedByMessage) == ("N/A", "N/A", False)
    explicit_null = [r for r in rows.values() if r.orderId == 7][0]
    assert explicit_null.orderStage is None
    assert explicit_null.messageSentTime == T("2024-03-01 09:05:00")
    cities = sorted((r.orderId, r.cityCode) for r in ingest.order_rows(prepared).collect())
    assert (3, None) in cities and (4, "N/A") not in cities and (7, "NYC") in cities


EXPECTED = {
    (1, "AMS"): (T("2024-03-01 09:00:02.100"), T("2024-03-01 09:00:00.900"), 1, 1, "Customer",
                 T("2024-03-01 09:00:00.900"), 1, T("2024-03-01 09:00:02.100"), "ARRIVED"),
    (2, "BER"): (T("2024-03-01 09:01:00"), None, 2, 0, "Courier", T("2024-03-01 09:01:00"), None,
                 T("2024-03-01 09:01:00"), "DELAYED"),
    (2, "CAI"): (T("2024-03-01 09:01:00"), None, 1, 0, "Courier", T("2024-03-01 09:01:00"), None,
                 T("2024-03-01 09:01:00"), "DELAYED"),
    (3, None): (None, None, 0, 0, "Unknown", None, None, None, "N/A"),
    (6, "MAD"): (T("2024-03-01 09:04:30"), T("2024-03-01 09:04:00"), 1, 3, "Courier", T("2024-03-01 09:04:00"), 30,
                 T("2024-03-01 09:04:30"), "FAILED"),
    (7, "NYC"): (None, None, 0, 0, "Unknown", T("2024-03-01 09:05:00"), None, T("2024-03-01 09:05:00"), None),
    (8, "PAR"): (T("2024-03-01 09:06:00"), T("2024-03-01 09:06:00"), 2, 2, "Customer", T("2024-03-01 09:06:00"), 0,
                 T("2024-03-01 09:06:00"), "ON_ROUTE"),
}


def test_summary_edge_cases(prepared):
    got = {(r[0], r[1]): tuple(r[2:]) for r in summarize(ingest.message_rows(prepared), ingest.order_rows(prepared)).collect()}
    assert got == EXPECTED


def test_summary_ignores_input_order_and_partitioning(prepared):
    msgs, ords = ingest.message_rows(prepared), ingest.order_rows(prepared)
    a = summarize(msgs.repartition(5), ords.repartition(3)).collect()
    b = summarize(msgs.coalesce(1).orderBy("messageSentTime"), ords.coalesce(1)).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_unique_summary_is_unaffected_by_repeats(prepared):
    msgs, ords = ingest.message_rows(prepared), ingest.order_rows(prepared)
    once = summarize(msgs, ords, unique=True).collect()
    twice = summarize(msgs.unionByName(msgs), ords.unionByName(ords), unique=True).collect()
    assert sorted(map(tuple, once), key=repr) == sorted(map(tuple, twice), key=repr)
    by_order = {r.order_id: r for r in once}
    assert by_order[2].city_code == "BER" and by_order[2].num_messages_courier == 1
    assert by_order[8].num_messages_courier == 1


def test_delay_is_never_negative(prepared):
    s = summarize(ingest.message_rows(prepared), ingest.order_rows(prepared))
    assert s.where("first_responsetime_delay_seconds < 0").count() == 0


def test_numbers_come_back_as_written(spark):
    texts = [
        '{"orderId": 12.50, "customerId":1e3,"courierId" : -0, "fromId":-7, "cityCode":"a \\"b\\": 1.50 \\\\", "toId": 1E+05}',
        '{"orderId":{"a": [1, "2.50"]}, "cityCode": [1 , 2], "fromId": 2.10, "toId": null, "orderStage": "{1.0"}',
        '{"orderId": 5, "x": [[1.0, "]"], {"y": -0.0}], "cityCode": "' + "é\\n" * 20_000 + '", "fromId": 0.10}',
    ]
    rows = ingest.decode(spark.createDataFrame(list(enumerate(texts)), "n int, value string")).orderBy("n").collect()
    assert not any(r.malformed for r in rows)
    a, b, c = rows
    assert (a.orderId, a.customerId, a.courierId, a.fromId, a.toId) == ("12.50", "1e3", "-0", "-7", "1E+05")
    assert a.cityCode == 'a "b": 1.50 \\'
    assert (b.orderId, b.cityCode, b.fromId, b.toId, b.orderStage) == ('{"a":[1,"2.50"]}', "[1,2]", "2.10", None, "{1.0")
    assert (c.orderId, c.fromId, c.cityCode) == ("5", "0.10", "é\n" * 20_000)


def test_a_final_line_feed_is_not_part_of_a_value(spark):
    from pyspark.sql import functions as F

    rows = spark.createDataFrame([("12", "2025-02-01T10:00:00Z"), ("12\n", "2025-02-01T10:00:00Z\n")], "n string, t string")
    got = rows.select(payload.to_long("n").alias("n"), payload.to_instant("t").isNotNull().alias("t")).collect()
    assert [tuple(r) for r in got] == [(12, True), (None, False)]
    text = '{"orderId": "12\\n", "customerId": 1, "messageSentTime": "2025-02-01T10:00:00Z\\n"}'
    feed = spark.createDataFrame([(1, text)], "event_seq long, value string").withColumn("publish_time", F.current_timestamp())
    rejected = ingest.reject_rows(ingest.prepare(ingest.one_per_delivery(feed)), "event_seq").collect()
    assert [r.reason for r in rejected] == ["bad_type"]


def test_a_key_counts_as_present_however_it_is_written(spark):
    # Made up: absent, JSON null, null with an escaped name, the name only as a value, null after a value.
    texts = ['{"orderId":1}', '{"orderStage": null}', '{"order\\u0053tage":null}', '{"x":"orderStage"}',
             '{"orderStage":"PENDING","orderStage":null}', '{"orderStage":"PENDING"}', '{"orderStage":null']
    rows = payload.decode_frame(spark.createDataFrame(list(enumerate(texts)), "n int, value string"))
    got = [r.has_orderStage for r in rows.orderBy("n").collect()]
    assert got == [False, True, True, False, True, True, False]


def test_message_rows_do_not_list_the_keys_of_every_payload(spark):
    """Keys are listed only where a missing value may be a JSON null, which saves a second parse."""
    rows = ingest.message_rows(ingest.prepare(spark.createDataFrame([("{}",)], "value string"))).select("senderAppType")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "_t_senderAppType" in plan and "AS keys#" not in plan
