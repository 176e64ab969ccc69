"""Past states of the conversation summary, by the time its rows arrived."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions import roles, timeutil
from parley.operators import summary as S
from parley.operators.sequence import with_next, with_running
from parley.schemas import SUMMARY_COLUMNS

_CONVERSATION = ["orderId", "cityCode"]

#: How the parts of a conversation's state combine when more rows arrive.
_PARTS = {
    "first_courier_message": "min", "first_customer_message": "min", "n_courier": "sum", "n_customer": "sum",
    "starter_sender": "min", "conversation_started_at": "min", "last_message_time": "max", "latest": "max",
    "n_rows": "sum", "k": "sum",
}
#: A conversation is in the summary once it has an order row and a message.
_EXISTS = "k > 0 and n_rows > 0"


def summary_versions(messages: DataFrame, orders: DataFrame, arrived: str = "arrived") -> DataFrame:
    """Every state that the summary of the rows has had: its columns, ``valid_from`` and ``valid_to``.

    Both tables say in ``arrived`` when each row came; null means before
    everything else. Rows that arrive at the same time take effect together.
    A state lasts until one of its columns changes; the current one has no
    ``valid_to``. The states that hold at a time are the summary of all rows
    that had arrived by then.

    Rows are first combined per conversation and arrival time, then summed up
    along time in two levels, so a conversation of any size is spread over tasks.
    """
    ts, courier, customer = F.col("messageSentTime"), roles.is_courier(), roles.is_customer()
    said = messages.groupBy("orderId", F.col(arrived).alias("valid_from")).agg(
        F.min(F.when(courier, ts)).alias("first_courier_message"),
        F.min(F.when(customer, ts)).alias("first_customer_message"),
        F.count_if(courier).alias("n_courier"),
        F.count_if(customer).alias("n_customer"),
        S.starter_sender(S.FLAG).alias("starter_sender"),
        F.min(ts).alias("conversation_started_at"),
        F.max(ts).alias("last_message_time"),
        F.max(F.struct(ts.alias("t"), F.col("orderStage").alias("s"))).alias("latest"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    placed = orders.groupBy(*_CONVERSATION, F.col(arrived).alias("valid_from")).agg(F.count(F.lit(1)).alias("k"))
    steps = said.join(orders.select(*_CONVERSATION).distinct(), "orderId").unionByName(placed, allowMissingColumns=True)
    # One key that is never null, so that the parts of a conversation are joined where they are.
    steps = steps.select(F.struct(*_CONVERSATION).alias("conversation"), _hour().alias("hour"), "valid_from", *_PARTS)
    steps = steps.repartition("conversation", "hour").groupBy("conversation", "hour", "valid_from").agg(
        *[getattr(F, how)(c).alias(c) for c, how in _PARTS.items()]
    )
    states = with_running(steps, ["conversation"], [F.col("valid_from")], F.col("hour"), _PARTS, before="before")
    shown = _state(states.where(_EXISTS), "conversation", "hour", "valid_from", "before").withColumnRenamed("state", "now")
    was = shown.select("conversation", "hour", "valid_from", "now", "before.*").withColumn("existed", F.expr(_EXISTS))
    changes = _state(was, "conversation", "hour", "valid_from", "now", "existed")
    changes = changes.where(~F.col("existed") | ~F.col("now").eqNullSafe(F.col("state"))).drop("existed", "state")
    return with_next(changes, ["conversation"], "valid_from", F.col("hour"), "valid_to").select("now.*", "valid_from", "valid_to")


def _hour() -> Column:
    """Hour of ``valid_from`` as a number that is never null: a bucket that follows time order."""
    return F.coalesce(F.floor(F.unix_micros("valid_from") / F.lit(timeutil.MICROS_PER_HOUR)), F.lit(-(2**62)))


def _state(parts: DataFrame, *keep: str) -> DataFrame:
    """The ``keep`` columns and the summary's row, as ``state``, that the parts of a conversation's state make."""
    whole = parts.select(*keep, "conversation.*", *_PARTS, F.col("latest.s").alias("last_message_order_stage"))
    return S.present(whole, *keep).select(*keep, F.struct(*SUMMARY_COLUMNS).alias("state"))
