"""Data-quality views of the chat tables: orphans, duplicates, collisions, anomalies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions import roles
from parley.schemas import MESSAGE_COLUMNS

TS = "messageSentTime"


def orphan_messages(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders with messages but no order row (the summary leaves them out)."""
    per_order = messages.groupBy("orderId").agg(
        F.count(F.lit(1)).alias("n_messages"), F.min(TS).alias("first_message_time"), F.max(TS).alias("last_message_time")
    )
    known = orders.select("orderId").distinct()
    return per_order.join(known, "orderId", "left_anti").withColumnRenamed("orderId", "order_id")


def order_city_resolution(orders: DataFrame) -> DataFrame:
    """One row per order: smallest non-null city, its rows and distinct cities."""
    return orders.groupBy(F.col("orderId").alias("order_id")).agg(
        F.min("cityCode").alias("city_code"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("cityCode").alias("n_cities"),
    ).withColumn("conflicting", F.col("n_cities") > 1)


def orders_without_messages(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders with an order row but no chat message."""
    per_order = orders.groupBy("orderId").agg(F.count(F.lit(1)).alias("n_order_rows"), F.min("cityCode").alias("city_code"))
    chatted = messages.select("orderId").distinct()
    return per_order.join(chatted, "orderId", "left_anti").select(
        F.col("orderId").alias("order_id"), "n_order_rows", "city_code"
    )


def duplicate_order_rows(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Chatted orders with two or more order rows (their summary is inflated or split)."""
    per_order = orders.groupBy("orderId").agg(
        F.count(F.lit(1)).alias("n_order_rows"),
        (F.countDistinct("cityCode") + F.max(F.col("cityCode").isNull().cast("int"))).alias("n_cities"),
    ).where(F.col("n_order_rows") >= 2)
    msg_counts = messages.groupBy("orderId").agg(F.count(F.lit(1)).alias("n_message_rows"))
    return per_order.join(msg_counts, "orderId").select(
        F.col("orderId").alias("order_id"), "n_order_rows", F.col("n_cities").cast("long"), "n_message_rows"
    )


def order_id_collisions(messages: DataFrame) -> DataFrame:
    """Order ids used by more than one customer.

    Rows are first reduced to (order, customer) pairs with their counts, so
    the customer list of an order is built from distinct values only.
    """
    pairs = messages.groupBy("orderId", "customerId").agg(F.count(F.lit(1)).alias("n"))
    per_order = pairs.groupBy("orderId").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("n").alias("n_messages"),
    ).where(F.col("n_customers") >= 2)
    lists = pairs.join(per_order.select("orderId"), "orderId", "left_semi").groupBy("orderId").agg(
        F.array_sort(F.collect_list("customerId")).alias("customer_ids")
    )
    return per_order.join(lists, "orderId").select(
        F.col("orderId").alias("order_id"), "n_customers", "customer_ids", "n_messages"
    )


def direction_mismatch(messages: DataFrame) -> DataFrame:
    """Messages whose sender and recipient ids contradict the sender's role."""
    courier = F.coalesce(roles.is_courier(), F.lit(False))
    considered = messages.where(
        roles.single_role() & F.col("courierId").isNotNull() & F.col("fromId").isNotNull() & F.col("toId").isNotNull()
    )
    exp_from = F.when(courier, F.col("courierId")).otherwise(F.col("customerId"))
    exp_to = F.when(courier, F.col("customerId")).otherwise(F.col("courierId"))
    ok = (F.col("fromId") == exp_from) & (F.col("toId") == exp_to)
    swapped = (F.col("fromId") == exp_to) & (F.col("toId") == exp_from)
    return considered.where(~ok).select(
        "orderId", "senderAppType", "courierId", "customerId", "fromId", "toId", TS,
        F.when(swapped, F.lit("swapped")).otherwise(F.lit("other")).alias("issue"),
    )


def start_flag_anomalies(messages: DataFrame) -> DataFrame:
    """Orders whose start flag is missing, repeated, or not on the earliest message."""
    flagged = F.coalesce(F.col("chatStartedByMessage"), F.lit(False))
    per_order = messages.dropDuplicates(MESSAGE_COLUMNS).groupBy("orderId").agg(
        F.count_if(flagged).alias("n_flagged"),
        F.count(F.lit(1)).alias("n_messages"),
        F.min(TS).alias("earliest"),
        F.min(F.when(flagged, F.col(TS))).alias("earliest_flagged"),
    )
    is_earliest = F.when(
        (F.col("n_flagged") > 0) & F.col("earliest").isNotNull(),
        F.coalesce(F.col("earliest_flagged") == F.col("earliest"), F.lit(False)),
    )
    out = per_order.select(
        F.col("orderId").alias("order_id"), "n_flagged", "n_messages", is_earliest.alias("flagged_is_earliest")
    )
    return out.where((F.col("n_flagged") != 1) | ~F.coalesce(F.col("flagged_is_earliest"), F.lit(True)))


def sender_type_census(messages: DataFrame) -> DataFrame:
    """Distinct sender values with their counts and the roles they get."""
    return messages.groupBy(F.col("senderAppType").alias("sender_app_type")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.countDistinct("orderId").alias("n_orders")
    ).select(
        "sender_app_type", "n_messages", "n_orders",
        roles.is_courier("sender_app_type").alias("is_courier"),
        roles.is_customer("sender_app_type").alias("is_customer"),
    )


# Validation rules of stored message rows, in report order.
VALIDATION_RULES = [
    "sender_null", "sender_na", "sender_no_role", "sender_both_roles", "stage_null", "stage_na",
    "flag_null", "time_null", "courier_null", "party_null", "repeated_row",
]


def message_validation(messages: DataFrame) -> DataFrame:
    """Count rows violating each expectation of the message table (zero rows included)."""
    sender = F.col("senderAppType")
    courier = F.coalesce(roles.is_courier(), F.lit(False))
    customer = F.coalesce(roles.is_customer(), F.lit(False))
    per_row = {
        "sender_null": sender.isNull(),
        "sender_na": sender == "N/A",
        "sender_no_role": sender.isNotNull() & ~courier & ~customer,
        "sender_both_roles": courier & customer,
        "stage_null": F.col("orderStage").isNull(),
        "stage_na": F.col("orderStage") == "N/A",
        "flag_null": F.col("chatStartedByMessage").isNull(),
        "time_null": F.col(TS).isNull(),
        "courier_null": F.col("courierId").isNull(),
        "party_null": F.col("fromId").isNull() | F.col("toId").isNull(),
    }
    # Group equal rows once: every count follows from the group's size.
    groups = messages.groupBy(*MESSAGE_COLUMNS).agg(F.count(F.lit(1)).alias("__n"))
    aggs = [F.sum(F.when(cond, F.col("__n")).otherwise(0)).alias(rule) for rule, cond in per_row.items()]
    aggs.append(F.sum(F.col("__n") - 1).alias("repeated_row"))
    totals = groups.agg(*aggs)
    stacked = ", ".join(f"'{r}', coalesce(`{r}`, 0L)" for r in VALIDATION_RULES)
    return totals.selectExpr(f"stack({len(VALIDATION_RULES)}, {stacked}) as (rule, n_rows)")


def stage_funnel(messages: DataFrame) -> DataFrame:
    """Per stage value: orders that ever show it and rows with it."""
    return messages.groupBy(F.col("orderStage").alias("order_stage")).agg(
        F.countDistinct("orderId").alias("n_orders"), F.count(F.lit(1)).alias("n_messages")
    )


def time_to_delivered(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order: time from its first message to the first one showing DELIVERED."""
    from parley.functions import timeutil

    ts = F.col(TS)
    per_order = messages.where(ts.isNotNull()).groupBy("orderId").agg(
        F.min(ts).alias("started_at"),
        F.min(F.when(F.col("orderStage") == "DELIVERED", ts)).alias("delivered_at"),
    ).where(F.col("delivered_at").isNotNull())
    cities = orders.groupBy("orderId").agg(F.min("cityCode").alias("city_code"))
    return per_order.join(cities, "orderId", "left").select(
        F.col("orderId").alias("order_id"), "city_code", "started_at", "delivered_at",
        timeutil.whole_seconds_between("delivered_at", "started_at").alias("seconds_to_delivered"),
    )


def normalized_code(c) -> "F.Column":
    """City code folded for comparison: invisible format characters removed,
    no-break spaces as spaces, surrounding spaces and tabs trimmed, upper case."""
    x = F.regexp_replace(c, "\\p{Cf}", "")
    x = F.regexp_replace(x, "\\x{00A0}", " ")
    x = F.regexp_replace(x, "^[ \\t]+|[ \\t]+$", "")
    return F.upper(x)


def city_code_variants(orders: DataFrame) -> DataFrame:
    """City codes that differ only by case, padding or invisible characters.

    One row per folded code with two or more distinct stored spellings:
    the folded code, the spellings (sorted), their count and the order rows
    that carry any of them. Spellings are reduced to distinct values before
    they are listed.
    """
    spellings = orders.where(F.col("cityCode").isNotNull()).groupBy("cityCode").agg(F.count(F.lit(1)).alias("n"))
    folded = spellings.withColumn("city_code", normalized_code(F.col("cityCode")))
    return folded.groupBy("city_code").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.array_sort(F.collect_list("cityCode")).alias("variants"),
        F.sum("n").alias("n_order_rows"),
    ).where(F.col("n_variants") >= 2)
