"""Decode, type and route landed payloads into message rows, order rows and rejects.

One payload can reach both tables or neither: the message route and the
order route look at the same decoded record independently.

* Message route: the ``orderId`` and ``customerId`` keys are present and not
  JSON null. The row is accepted when each of its nine fields that is
  present and non-null converts to its column type. Absent ``senderAppType``
  and ``orderStage`` become ``'N/A'``, an absent ``chatStartedByMessage``
  becomes false, other absent keys null; an explicit JSON null stays null.
* Order route: the ``orderId`` key is present and not JSON null, and the city
  is not the text ``'N/A'``; an absent city counts as ``'N/A'``. Accepted when
  ``orderId`` converts.
* Rejects: the first reason that applies of ``malformed`` (not one JSON
  object), ``bad_type`` (a route refused a field) and ``unrouted``.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions import payload
from parley.functions.once import where_computed
from parley.schemas import (
    ABSENT_DEFAULTS,
    BOOLEAN_KEYS,
    INTEGER_KEYS,
    KNOWN_KEYS,
    MESSAGE_COLUMNS,
    STRING_KEYS,
    TIMESTAMP_KEYS,
)

MALFORMED = "malformed"
BAD_TYPE = "bad_type"
UNROUTED = "unrouted"


def one_per_delivery(feed: DataFrame, key: str = "event_seq") -> DataFrame:
    """Keep one row per delivery id; rows sharing it are redelivered copies.

    Redelivered copies are equal in every column, so deduplicating whole
    rows keeps exactly one per delivery id. Grouping by all columns needs no
    aggregate buffer, which lets Spark use a hash aggregate (with map-side
    partial deduplication) instead of the sort-based one that keeping the
    first text per key would need.
    """
    if key not in feed.columns:
        raise ValueError(f"feed has no {key} column")
    return feed.dropDuplicates()


def decode(raw: DataFrame, value: str = "value", more: tuple[str, ...] = ()) -> DataFrame:
    """Add ``malformed``, ``keys`` and the ten known keys as text to ``raw``, and any key of ``more`` as ``more_<key>``."""
    return payload.decode_frame(raw, value, more)


def _typed(key: str) -> Column:
    text = F.col(key)
    if key in INTEGER_KEYS:
        return payload.to_long(text)
    if key in BOOLEAN_KEYS:
        return payload.to_boolean(text)
    if key in TIMESTAMP_KEYS:
        return payload.to_instant(text)
    return text


def _fails(key: str) -> Column:
    """The key holds a non-null value that does not convert to its type."""
    if key in STRING_KEYS:
        return F.lit(False)
    return F.col(key).isNotNull() & F.col(f"_t_{key}").isNull()


def apply_schema(decoded: DataFrame) -> DataFrame:
    """Add typed columns ``_t_<key>`` and ``bad_fields`` to a decoded frame.

    ``bad_fields`` holds the sorted names of present, non-null fields whose
    text does not convert: empty when none fail, null for malformed input.
    """
    typed = decoded.select("*", *[_typed(k).alias(f"_t_{k}") for k in KNOWN_KEYS])
    failed = [F.when(_fails(k), F.lit(k)) for k in sorted(KNOWN_KEYS)]
    bad = F.when(~F.col("malformed"), F.filter(F.array(*failed), lambda x: x.isNotNull()))
    return typed.withColumn("bad_fields", bad)


def classify(typed: DataFrame) -> DataFrame:
    """Add ``is_message``, ``message_ok``, ``is_order``, ``order_ok`` and ``reason``."""
    is_message = (~F.col("malformed")) & F.col("orderId").isNotNull() & F.col("customerId").isNotNull()
    message_ok = ~F.col("malformed") & ~reduce(or_, [_fails(k) for k in MESSAGE_COLUMNS])
    city_is_na = ~F.col("has_cityCode") | F.col("cityCode").eqNullSafe("N/A")
    is_order = (~F.col("malformed")) & F.col("orderId").isNotNull() & ~city_is_na
    order_ok = F.col("_t_orderId").isNotNull()
    reason = (
        F.when(F.col("malformed"), F.lit(MALFORMED))
        .when((is_message & ~message_ok) | (is_order & ~order_ok), F.lit(BAD_TYPE))
        .when(~is_message & ~is_order, F.lit(UNROUTED))
    )
    return typed.select(
        "*",
        is_message.alias("is_message"),
        message_ok.alias("message_ok"),
        is_order.alias("is_order"),
        order_ok.alias("order_ok"),
        reason.alias("reason"),
    )


def prepare(raw: DataFrame, value: str = "value", more: tuple[str, ...] = ()) -> DataFrame:
    """Decode, type and classify in one narrow (shuffle-free) projection."""
    return classify(apply_schema(decode(raw, value, more)))


def message_value(key: str) -> Column:
    """Typed value of a message field, with the default for an absent key."""
    typed = F.col(f"_t_{key}")
    if key in ABSENT_DEFAULTS:
        return F.when(F.col(f"has_{key}"), typed).otherwise(F.lit(ABSENT_DEFAULTS[key]))
    return typed


def raw_value(key: str) -> Column:
    """Text of a field as the payload has it, with the default for an absent key."""
    if key in ABSENT_DEFAULTS:
        return F.when(F.col(f"has_{key}"), F.col(key)).otherwise(F.lit(ABSENT_DEFAULTS[key]).cast("string"))
    return F.col(key)


def message_rows(prepared: DataFrame, *keep: str) -> DataFrame:
    """Accepted message rows: the nine message columns with their types, after any
    ``keep`` columns of the input and before the further keys that were decoded."""
    more = [F.col(c).alias(c.removeprefix("more_")) for c in prepared.columns if c.startswith("more_")]
    return where_computed(prepared, F.col("is_message") & F.col("message_ok")).select(
        *keep, *[message_value(k).alias(k) for k in MESSAGE_COLUMNS], *more
    )


def order_rows(prepared: DataFrame, *keep: str) -> DataFrame:
    """Accepted order rows (cityCode, orderId) after any ``keep`` columns;
    a JSON null city stays null."""
    return where_computed(prepared, F.col("is_order") & F.col("order_ok")).select(
        *keep, F.col("_t_cityCode").alias("cityCode"), F.col("_t_orderId").alias("orderId")
    )


def reject_rows(prepared: DataFrame, *keep: str) -> DataFrame:
    """Refused or unrouted payloads: the ``keep`` columns, ``value`` and ``reason``."""
    return where_computed(prepared, F.col("reason").isNotNull()).select(*keep, "value", "reason")


def decoded_view(prepared: DataFrame, *keep: str) -> DataFrame:
    """The public decoded shape: ``keep`` columns, malformed, keys, ten text fields."""
    return prepared.select(*keep, "malformed", "keys", *KNOWN_KEYS)


def typed_view(prepared: DataFrame, *keep: str) -> DataFrame:
    """The public typed shape: ``keep`` columns, ten typed fields and bad_fields."""
    return prepared.select(*keep, *[F.col(f"_t_{k}").alias(k) for k in KNOWN_KEYS], "bad_fields")

