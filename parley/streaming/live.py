"""Results kept current while the feed streams in.

Each job reads the feed stream, keeps one delivery per ``event_seq``, takes
the message (and order) rows the batch ingest would accept, and maintains a
per-key aggregate with :mod:`parley.streaming.snapshots`. Their final state
equals the batch computation over the same rows, whatever the arrival
order, batch boundaries or restarts, because every aggregate used is
order-insensitive and exactly-once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parley.functions import roles, timeutil
from parley.operators import ingest
from parley.operators.summary import latest_stage
from parley.streaming.ingest import deduplicated
from parley.streaming.snapshots import read_latest, start_snapshot_aggregation
from parley.streaming.source import read_feed_stream, use_rocksdb_state

TS = "messageSentTime"


def accepted_messages(stream: DataFrame) -> DataFrame:
    """Message rows the batch ingest would accept, one delivery per event_seq."""
    return ingest.message_rows(ingest.prepare(deduplicated(stream)))


def _start(spark, landing, max_files, stream_fn, keys, aggs, output, checkpoint, **trigger):
    use_rocksdb_state(spark)
    stream = stream_fn(read_feed_stream(spark, landing, max_files))
    return start_snapshot_aggregation(stream, keys, aggs, output, checkpoint, **trigger)


# --- live conversation summary ----------------------------------------------

def _tagged(stream: DataFrame) -> DataFrame:
    """Accepted message and order rows of the stream in one shape, tagged by kind.

    A record can be both a message and an order; one projection builds both
    parts and explodes them, so the stream is decoded and deduplicated once.
    """
    p = ingest.prepare(deduplicated(stream))
    m = F.col("is_message") & F.col("message_ok")
    o = F.col("is_order") & F.col("order_ok")
    as_message = F.struct(
        F.col("_t_orderId").alias("orderId"),
        ingest.message_value("senderAppType").alias("senderAppType"),
        ingest.message_value("chatStartedByMessage").alias("chatStartedByMessage"),
        ingest.message_value("orderStage").alias("orderStage"),
        F.col(f"_t_{TS}").alias(TS),
        F.lit(None).cast("string").alias("cityCode"),
        F.lit(True).alias("is_msg"),
    )
    as_order = F.struct(
        F.col("_t_orderId").alias("orderId"),
        F.lit(None).cast("string").alias("senderAppType"),
        F.lit(None).cast("boolean").alias("chatStartedByMessage"),
        F.lit(None).cast("string").alias("orderStage"),
        F.lit(None).cast("timestamp").alias(TS),
        F.col("_t_cityCode").alias("cityCode"),
        F.lit(False).alias("is_msg"),
    )
    parts = F.filter(F.array(F.when(m, as_message), F.when(o, as_order)), lambda x: x.isNotNull())
    return p.select(F.explode(parts).alias("r")).select("r.*")


def _summary_aggs():
    m = F.col("is_msg")
    ts = F.when(m, F.col(TS))
    courier = m & roles.is_courier()
    customer = m & roles.is_customer()
    flagged = m & F.coalesce(F.col("chatStartedByMessage"), F.lit(False)) & roles.has_role()
    stage = F.max(F.when(m, F.struct(F.col(TS).alias("t"), F.col("orderStage").alias("s"))))
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.min(F.when(courier, F.col(TS))).alias("first_courier_message"),
        F.min(F.when(customer, F.col(TS))).alias("first_customer_message"),
        F.count_if(courier).alias("n_courier"),
        F.count_if(customer).alias("n_customer"),
        F.min(F.when(flagged, F.col("senderAppType"))).alias("starter_sender"),
        F.min(ts).alias("conversation_started_at"),
        F.max(ts).alias("last_message_time"),
        stage.getField("s").alias("last_message_order_stage"),
    ]


def start_live_summary(spark: SparkSession, landing: str, output: str, checkpoint: str,
                       max_files_per_trigger: int | None = 1, **trigger) -> StreamingQuery:
    """Keep the conversation summary of the streamed feed in ``output``.

    The state has one row for an order's messages and one for each of its
    cities, which counts the order rows, so repeats do not make it grow.
    """
    keys = {"order_id": F.col("orderId"), "is_msg": F.col("is_msg"), "city_code": F.col("cityCode")}
    return _start(spark, landing, max_files_per_trigger, _tagged, keys, _summary_aggs(), output, checkpoint, **trigger)


def read_live_summary(spark: SparkSession, output: str) -> DataFrame:
    """The summary as of the last batch: orders with both a message and an order row."""
    parts = read_latest(spark, output, ["order_id", "is_msg", "city_code"])
    cities = parts.where(~F.col("is_msg")).select("order_id", "city_code", F.col("n_rows").alias("k"))
    delay = F.abs(timeutil.whole_seconds_between("first_customer_message", "first_courier_message"))
    return parts.where("is_msg").drop("is_msg", "city_code", "n_rows").join(cities, "order_id").select(
        "order_id",
        "city_code",
        "first_courier_message",
        "first_customer_message",
        (F.col("n_courier") * F.col("k")).alias("num_messages_courier"),
        (F.col("n_customer") * F.col("k")).alias("num_messages_customer"),
        roles.starter_label(F.col("starter_sender")).alias("first_message_by"),
        "conversation_started_at",
        delay.alias("first_responsetime_delay_seconds"),
        "last_message_time",
        "last_message_order_stage",
    )


# --- current stage per order ------------------------------------------------


def start_stage_latest(spark: SparkSession, landing: str, output: str, checkpoint: str,
                       max_files_per_trigger: int | None = 1, **trigger) -> StreamingQuery:
    """Keep each order's latest message time, current stage and message count."""
    aggs = [F.max(TS).alias("last_message_time"), latest_stage().alias("current_stage"),
            F.count(F.lit(1)).alias("n_messages")]
    return _start(spark, landing, max_files_per_trigger, accepted_messages, {"order_id": F.col("orderId")},
                  aggs, output, checkpoint, **trigger)


def read_stage_latest(spark: SparkSession, output: str) -> DataFrame:
    return read_latest(spark, output, ["order_id"])


# --- hourly volume ----------------------------------------------------------


def start_windowed_volume(spark: SparkSession, landing: str, output: str, checkpoint: str,
                          max_files_per_trigger: int | None = 1, **trigger) -> StreamingQuery:
    """Keep per (UTC hour, order) message counts by side.

    Distinct orders per hour cannot be counted exactly by one streaming
    aggregation, so the state is kept per (hour, order) and the hourly
    totals are a small batch rollup of the newest snapshots.
    """
    courier = F.coalesce(roles.is_courier(), F.lit(False))
    customer = F.coalesce(roles.is_customer(), F.lit(False))
    aggs = [
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(courier).alias("n_courier"),
        F.count_if(customer).alias("n_customer"),
        F.count_if(~courier & ~customer).alias("n_no_role"),
    ]

    def timed(stream):
        return accepted_messages(stream).where(F.col(TS).isNotNull())

    keys = {"hour_start": timeutil.utc_hour(TS), "orderId": F.col("orderId")}
    return _start(spark, landing, max_files_per_trigger, timed, keys, aggs, output, checkpoint, **trigger)


def read_windowed_volume(spark: SparkSession, output: str) -> DataFrame:
    per_order = read_latest(spark, output, ["hour_start", "orderId"])
    return per_order.groupBy("hour_start").agg(
        F.sum("n_messages").alias("n_messages"),
        F.sum("n_courier").alias("n_courier"),
        F.sum("n_customer").alias("n_customer"),
        F.sum("n_no_role").alias("n_no_role"),
        F.count(F.lit(1)).alias("n_orders"),
    )


# --- unanswered customer alerts ---------------------------------------------


def start_unanswered_alerts(spark: SparkSession, landing: str, output: str, checkpoint: str,
                            max_files_per_trigger: int | None = 1, **trigger) -> StreamingQuery:
    """Keep each order's first customer and first courier message times."""
    aggs = [
        F.min(F.when(roles.is_customer(), F.col(TS))).alias("first_customer_message"),
        F.min(F.when(roles.is_courier(), F.col(TS))).alias("first_courier_message"),
    ]
    return _start(spark, landing, max_files_per_trigger, accepted_messages, {"order_id": F.col("orderId")},
                  aggs, output, checkpoint, **trigger)


def read_unanswered_alerts(spark: SparkSession, output: str, threshold_seconds: int = 300) -> DataFrame:
    """Orders whose customer wrote first and no courier wrote within the threshold."""
    firsts = read_latest(spark, output, ["order_id"])
    due = F.timestamp_micros(F.unix_micros("first_customer_message") + F.lit(threshold_seconds * 1_000_000))
    alerted = F.col("first_customer_message").isNotNull() & (
        F.col("first_courier_message").isNull() | (F.col("first_courier_message") > due)
    )
    return firsts.where(alerted).select("order_id", "first_customer_message", due.alias("due_at"))
