"""Monitoring reports over the landed payload feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions import timeutil
from parley.operators import ingest
from parley.schemas import KNOWN_KEYS


def feed_schema_drift(feed: DataFrame) -> DataFrame:
    """Distinct top-level key sets of valid deliveries, with unknown keys and first/last arrival."""
    decoded = ingest.decode(ingest.one_per_delivery(feed).select("event_seq", "publish_time", "value"))
    valid = decoded.where(~F.col("malformed")).select(
        F.array_sort(F.array_distinct("keys")).alias("key_set"), "publish_time"
    )
    known = F.array(*[F.lit(k) for k in KNOWN_KEYS])
    return valid.groupBy("key_set").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min("publish_time").alias("first_seen"),
        F.max("publish_time").alias("last_seen"),
    ).select(
        "key_set", "n_deliveries", F.array_sort(F.array_except("key_set", known)).alias("unknown_keys"),
        "first_seen", "last_seen",
    )


def feed_quality_by_hour(feed: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: deliveries, accepted messages and orders, rejects by reason."""
    p = ingest.prepare(ingest.one_per_delivery(feed))
    reason = F.col("reason")
    return p.groupBy(timeutil.utc_hour("publish_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count_if(F.col("is_message") & F.col("message_ok")).alias("n_messages"),
        F.count_if(F.col("is_order") & F.col("order_ok")).alias("n_orders"),
        F.count_if(reason == ingest.MALFORMED).alias("n_malformed"),
        F.count_if(reason == ingest.BAD_TYPE).alias("n_bad_type"),
        F.count_if(reason == ingest.UNROUTED).alias("n_unrouted"),
    )


def late_arrival_report(feed: DataFrame) -> DataFrame:
    """Per UTC arrival date: how late accepted messages arrived after their send time."""
    p = ingest.prepare(ingest.one_per_delivery(feed))
    msgs = ingest.message_rows(p, "publish_time").where(F.col("messageSentTime").isNotNull())
    late = timeutil.whole_seconds_between("publish_time", "messageSentTime")
    return msgs.select(timeutil.utc_date("publish_time").alias("publish_date"), late.alias("lateness")).groupBy(
        "publish_date"
    ).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("lateness") > 3600).alias("n_late_1h"),
        F.count_if(F.col("lateness") > 86400).alias("n_late_1d"),
        F.count_if(F.col("lateness") < 0).alias("n_early"),
        F.max("lateness").alias("max_lateness_seconds"),
    )


def duplicate_delivery_report(feed: DataFrame) -> DataFrame:
    """Per UTC arrival date: rows, deliveries, broker redeliveries and republished payloads.

    A delivery is republished when an earlier delivery (smaller event_seq)
    carried the same text. Rather than join every delivery to its text's
    first delivery (skewed when one text repeats very often), deliveries are
    counted per (text, date), the first delivery's date is found per text,
    and each text's first date gives back one delivery.
    """
    date = timeutil.utc_date("publish_time")
    rows = feed.groupBy(date.alias("publish_date")).agg(F.count(F.lit(1)).alias("n_rows"))
    deliveries = ingest.one_per_delivery(feed).select("event_seq", "value", date.alias("publish_date"))
    per_date = deliveries.groupBy("publish_date").agg(F.count(F.lit(1)).alias("n_deliveries"))
    per_text_date = deliveries.groupBy("value", "publish_date").agg(F.count(F.lit(1)).alias("n"))
    first = deliveries.groupBy("value").agg(
        F.min(F.struct("event_seq", "publish_date")).getField("publish_date").alias("first_date")
    )
    republished = (
        per_text_date.join(first, "value")
        .select("publish_date", (F.col("n") - (F.col("publish_date") == F.col("first_date")).cast("long")).alias("r"))
        .groupBy("publish_date")
        .agg(F.sum("r").alias("n_republished"))
    )
    out = rows.join(per_date, "publish_date").join(republished, "publish_date")
    return out.select(
        "publish_date", "n_rows", "n_deliveries", (F.col("n_rows") - F.col("n_deliveries")).alias("n_redelivered"),
        "n_republished",
    )
