"""Within-conversation sequences: stage transitions, sessions, reply gaps, turns.

All of them sort an order's messages in time and look at neighbours. They
use the two-level helpers of :mod:`parley.operators.sequence`, bucketed by
the minute of the message time, so a conversation with a huge share of all
rows is still spread over many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions import roles, timeutil
from parley.operators.sequence import minute_bucket, with_previous, with_running_count, with_session_number
from parley.schemas import MESSAGE_COLUMNS

TS = "messageSentTime"


def timed_distinct(messages: DataFrame) -> DataFrame:
    """Distinct message rows (exact repeats once) that have a send time."""
    return messages.where(F.col(TS).isNotNull()).dropDuplicates(MESSAGE_COLUMNS)


def stage_transition_counts(messages: DataFrame) -> DataFrame:
    """How the shown stage changes from one message to the next within orders."""
    rows = timed_distinct(messages).select("orderId", TS, "orderStage")
    order = [F.col(TS).asc(), F.col("orderStage").asc_nulls_first()]
    # The first row of an order has no predecessor: prev_ts marks a real pair.
    paired = with_previous(rows, ["orderId"], order, minute_bucket(TS), ["orderStage", TS], prefix="prev_")
    pairs = paired.where(F.col(f"prev_{TS}").isNotNull())
    return pairs.groupBy(F.col("prev_orderStage").alias("from_stage"), F.col("orderStage").alias("to_stage")).agg(
        F.count(F.lit(1)).alias("n_transitions"),
        F.countDistinct("orderId").alias("n_orders"),
    )


#: Phase of an order in which each stage is shown.
STAGE_PHASES = {
    "PENDING": 1,
    "ACCEPTED": 2, "PROCESSING": 2, "AWAITING_PICKUP": 2,
    "IN_TRANSIT": 3, "ON_ROUTE": 3, "OUT_FOR_DELIVERY": 3,
    "DELIVERED": 4, "COMPLETED": 4, "CANCELLED": 4, "FAILED": 4, "RETURNED": 4,
}


def stage_regressions(messages: DataFrame, phases: dict[str, int] | None = None) -> DataFrame:
    """Consecutive messages of an order whose shown stage falls back to an earlier phase.

    Messages without a time or with a stage outside ``phases`` are passed
    over; at equal times the earlier phase comes first, so ties never regress.
    """
    phase_of = F.create_map(*[F.lit(x) for item in (phases or STAGE_PHASES).items() for x in item])
    rows = messages.where(F.col(TS).isNotNull()).select("orderId", TS, "orderStage").distinct()
    rows = rows.withColumn("phase", phase_of[F.col("orderStage")]).where(F.col("phase").isNotNull())
    order = [F.col(TS).asc(), F.col("phase").asc(), F.col("orderStage").asc()]
    paired = with_previous(rows, ["orderId"], order, minute_bucket(TS), ["orderStage", TS, "phase"])
    return paired.where(F.col("phase") < F.col("prev_phase")).select(
        F.col("orderId").alias("order_id"), F.col("prev_orderStage").alias("from_stage"), F.col("orderStage").alias("to_stage"),
        F.col(f"prev_{TS}").alias("from_time"), F.col(TS).alias("to_time"),
    )


def conversation_sessions(messages: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Split each order's chat into sessions separated by silences of at least ``gap_seconds``."""
    rows = timed_distinct(messages).select("orderId", TS, "senderAppType", "orderStage")
    numbered = with_session_number(rows, ["orderId"], TS, gap_seconds * 1_000_000, "session_no")
    return numbered.groupBy(F.col("orderId").alias("order_id"), F.col("session_no").cast("int").alias("session_no")).agg(
        F.min(TS).alias("session_start"),
        F.max(TS).alias("session_end"),
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(roles.is_courier()).alias("n_courier"),
        F.count_if(roles.is_customer()).alias("n_customer"),
    )


def reply_gap_stats(messages: DataFrame) -> DataFrame:
    """Gaps between consecutive messages by the sides that wrote before and after."""
    rows = timed_distinct(messages).select("orderId", TS, "senderAppType", "orderStage").withColumn(
        "side", roles.side()
    )
    order = [F.col(TS).asc(), F.col("senderAppType").asc_nulls_first(), F.col("orderStage").asc_nulls_first()]
    paired = with_previous(rows, ["orderId"], order, minute_bucket(TS), [TS, "side"], prefix="prev_")
    gap = timeutil.seconds_between(TS, f"prev_{TS}")
    return (
        paired.where(F.col(f"prev_{TS}").isNotNull())
        .groupBy(F.col("prev_side"), F.col("side").alias("next_side"))
        .agg(F.count(F.lit(1)).alias("n_gaps"), F.avg(gap).alias("avg_gap_seconds"), F.max(gap).alias("max_gap_seconds"))
    )


def turn_taking(messages: DataFrame) -> DataFrame:
    """Turns per conversation among messages from exactly one side."""
    rows = (
        timed_distinct(messages)
        .where(roles.single_role())
        .select("orderId", TS, "senderAppType")
        .withColumn("side", roles.side())
    )
    order = [F.col(TS).asc(), F.col("senderAppType").asc()]
    paired = with_previous(rows, ["orderId"], order, minute_bucket(TS), ["side"], prefix="prev_")
    new_turn = F.col("prev_side").isNull() | (F.col("prev_side") != F.col("side"))
    first = F.min(F.struct(F.col(TS), F.col("senderAppType"), F.col("side"))).getField("side")
    return paired.groupBy(F.col("orderId").alias("order_id")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(new_turn).alias("n_turns"),
        first.alias("first_side"),
    )


def conversation_length_histogram(messages: DataFrame) -> DataFrame:
    """Number of orders per conversation length (distinct rows per order)."""
    lengths = messages.dropDuplicates(MESSAGE_COLUMNS).groupBy("orderId").agg(F.count(F.lit(1)).alias("n_messages"))
    return lengths.groupBy("n_messages").agg(F.count(F.lit(1)).alias("n_orders"))


def current_order_stage(messages: DataFrame) -> DataFrame:
    """Latest message time and stage per chatted order, with its message count."""
    from parley.operators.summary import latest_stage

    return messages.groupBy(F.col("orderId").alias("order_id")).agg(
        F.max(TS).alias("last_message_time"),
        latest_stage().alias("current_stage"),
        F.count(F.lit(1)).alias("n_messages"),
    )


def messages_with_recency(messages: DataFrame) -> DataFrame:
    """All message rows with ``recency``: 1 for the newest message of its order.

    Newest first means time descending with null times last, then stage
    descending with nulls last, then the other columns ascending with nulls
    first.
    """
    others = [c for c in MESSAGE_COLUMNS if c not in ("orderId", TS, "orderStage")]
    newest_first = [F.col(TS).desc_nulls_last(), F.col("orderStage").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in others]
    # Minutes count down, and rows without a time come after all of them.
    bucket = F.coalesce(-minute_bucket(TS), F.lit(2**62))
    ranked = with_running_count(messages, ["orderId"], newest_first, bucket, F.lit(True), "recency")
    return ranked.select(*MESSAGE_COLUMNS, F.col("recency").cast("int"))


def transcript_pages(messages: DataFrame, page_size: int = 100) -> DataFrame:
    """Each conversation as time-ordered pages of at most ``page_size`` messages.

    One array per whole conversation would put a very long conversation in
    a single row and a single task; pages keep every row bounded. Messages
    are ordered by time (nulls last), then sender, stage and flag (nulls
    first); repeated rows are kept. Positions come from the skew-safe
    running count, then each page is collected and sorted by position.
    """
    order = [
        F.col(TS).asc_nulls_last(), F.col("senderAppType").asc_nulls_first(),
        F.col("orderStage").asc_nulls_first(), F.col("chatStartedByMessage").asc_nulls_first(),
    ]
    # Null times sort last: give them the bucket after every real minute.
    bucket = F.coalesce(minute_bucket(TS), F.lit(2**62))
    numbered = with_running_count(messages, ["orderId"], order, bucket, F.lit(True), "__pos")
    page = F.floor((F.col("__pos") - 1) / F.lit(page_size)).cast("int") + 1
    item = F.struct(
        F.col("__pos").alias("pos"), F.col(TS).alias("sent_at"), F.col("senderAppType").alias("sender"),
        F.col("orderStage").alias("stage"), F.col("chatStartedByMessage").alias("started"),
    )
    pages = numbered.groupBy(F.col("orderId").alias("order_id"), page.alias("page_no")).agg(
        F.array_sort(F.collect_list(item)).alias("items")
    )
    return pages.select(
        "order_id", "page_no",
        F.transform("items", lambda x: F.struct(
            x["sent_at"].alias("sent_at"), x["sender"].alias("sender"), x["stage"].alias("stage"),
            x["started"].alias("started"))).alias("messages"),
    )
