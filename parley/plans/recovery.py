"""Bringing quarantined payloads into the chat tables where they hold a whole record.

Some payloads are refused only for stray characters around a sound record: a
bracket of the list it was cut from, a brace too many, NUL bytes. The record
is cut out as it stands and judged like any payload. Cut-off text stays in
quarantine.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.once import where_computed
from parley.operators import ingest
from parley.schemas import MESSAGES_TABLE, ORDERS_TABLE, QUARANTINE_TABLE
from parley.sources import warehouse

RECOVERED_TABLE = "chat_recovered"
RECOVERY = "recovery"

_BEFORE = r"\A[\x00 \t\n\r\[]*"
_AFTER = r"\A[\x00 \t\n\r\]}]*\z"


def with_inner_object(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Add ``name``: what would be the one JSON object in ``value`` but for stray characters around it, or null.

    Braces outside strings tell where the object ends: as many as there are
    too many at the end of the text do not belong to it. Whether it is valid is
    left to the decoder. Each step is a projection, so none is computed twice.
    """
    braces = lambda text, brace: F.length(text) - F.length(F.replace(text, F.lit(brace), F.lit("")))
    text = rows.select("*", F.regexp_replace(value, _BEFORE, "").alias("__text"))
    outside = text.select("*", F.regexp_replace(F.regexp_replace("__text", r"\\[\s\S]", ""), '"[^"]*"', "").alias("__outside"))
    counted = outside.select("*", (braces(F.col("__outside"), "}") - braces(F.col("__outside"), "{")).alias("__extra"))
    own = counted.select("*", (braces(F.col("__text"), "}") - F.col("__extra")).alias("__own"))
    cut = own.select("*", F.concat(F.call_function("substring_index", F.col("__text"), F.lit("}"), F.col("__own")), F.lit("}")).alias("__cut"))
    rest = F.substring(F.col("__text"), F.length("__cut") + 1, F.length("__text"))
    whole = F.col("__text").startswith("{") & (F.col("__extra") >= 0) & (F.col("__own") > 0) & rest.rlike(_AFTER)
    return cut.select(*rows.columns, F.when(whole, F.col("__cut")).alias(name))


def judge(rejects: DataFrame) -> DataFrame:
    """``rejects`` with ``repaired_value``, the record of a repairable payload, and ``outcome``: recovered or kept."""
    rows = rejects.select(F.struct(*rejects.columns).alias("row"))
    malformed = F.when(F.col("row.reason") == ingest.MALFORMED, F.col("row.value"))
    judged = ingest.prepare(with_inner_object(rows, malformed, "repaired"), "repaired")
    sound = F.col("repaired").isNotNull() & ~F.col("malformed")
    outcome = F.when(sound & F.col("reason").isNull(), "recovered").otherwise("kept")
    return judged.select("row.*", F.when(sound, F.col("repaired")).alias("repaired_value"), outcome.alias("outcome"))


def recover_quarantined(spark: SparkSession, target: str) -> DataFrame:
    """Ingest what can be recovered from the quarantine of warehouse ``target``.

    Returns one row per rejected delivery, also of earlier runs: event_seq,
    reason, outcome, repaired_value. What is to be recovered is first entered in
    a table of its own under a number; a run after a stop completes that batch
    before it looks for more, so every row is appended once.
    """
    quarantine = warehouse.read_with_batch(spark, target, QUARANTINE_TABLE)
    judged = judge(quarantine).withColumnRenamed(warehouse.BATCH, "rejected_in")
    warehouse.create_if_needed(spark, target, RECOVERED_TABLE, judged.drop("outcome").schema)
    last = warehouse.manifest(spark, target, RECOVERED_TABLE).done.get(RECOVERY, -1)
    if last >= 0:
        _complete(spark, target, last)
        judged = judge(warehouse.read_with_batch(spark, target, QUARANTINE_TABLE)).withColumnRenamed(warehouse.BATCH, "rejected_in")
    found = where_computed(judged, F.col("outcome") == "recovered").drop("outcome")
    if not found.isEmpty():
        warehouse.append(found, target, RECOVERED_TABLE, RECOVERY, last + 1)
        _complete(spark, target, last + 1)
    columns = ["event_seq", "reason", "outcome", "repaired_value"]
    recovered = warehouse.read(spark, target, RECOVERED_TABLE).withColumn("outcome", F.lit("recovered"))
    kept = judge(warehouse.read(spark, target, QUARANTINE_TABLE))
    return recovered.select(*columns).unionByName(kept.select(*columns))


def _complete(spark: SparkSession, target: str, number: int) -> None:
    """Append the rows of a batch of recovered payloads and take them out of quarantine, as far as that is not done."""
    entered = warehouse.read_with_batch(spark, target, RECOVERED_TABLE).where(F.col(warehouse.BATCH) == f"{RECOVERY}-{number:010d}")
    prepared = ingest.prepare(entered.select(F.col("repaired_value").alias("value")))
    warehouse.append(ingest.message_rows(prepared), target, MESSAGES_TABLE, RECOVERY, number)
    warehouse.append(ingest.order_rows(prepared), target, ORDERS_TABLE, RECOVERY, number)
    keys = entered.select(F.col("rejected_in").alias("b"), F.col("event_seq").alias("s"), F.col("value").alias("v"))

    def mark(rows: DataFrame) -> DataFrame:
        same = (rows[warehouse.BATCH] == F.col("b")) & rows["event_seq"].eqNullSafe(F.col("s")) & (rows["value"] == F.col("v"))
        return rows.join(keys.distinct().withColumn("recovered", F.lit(True)), same, "left").drop("b", "s", "v")

    warehouse.delete(spark, target, QUARANTINE_TABLE, mark, "recovered")
