"""Jobs over the chat tables: volume over time, people, and data quality."""

from pyspark.sql import DataFrame, SparkSession

from parley.operators import activity as A
from parley.operators import people as P
from parley.operators import quality as Q
from parley.sources import tables


def _m(spark, d):
    return tables.messages(spark, d)


def _o(spark, d):
    return tables.orders(spark, d)


def hourly_message_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per UTC hour split by sender side, with distinct orders."""
    return A.hourly_message_volume(_m(spark, tables_dir))


def sliding_message_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and orders in 15-minute windows sliding every 5 minutes."""
    return A.sliding_message_volume(_m(spark, tables_dir))


def active_conversations_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders open in each UTC minute, from first to last message inclusive."""
    return A.active_conversations_per_minute(_m(spark, tables_dir))


def courier_concurrent_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per courier: its order spans and the most of them open at one instant."""
    return A.courier_concurrent_chats(_m(spark, tables_dir))


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: messages, and HLL estimates of distinct customers and orders."""
    return A.approx_distinct_customers(_m(spark, tables_dir))


def customer_conversation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: orders chatted about, messages, messages sent, first and last time."""
    return P.customer_conversation_history(_m(spark, tables_dir))


def courier_daily_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per courier and UTC day: orders chatted on, messages sent, all messages."""
    return P.courier_daily_workload(_m(spark, tables_dir))


def top_orders_by_messages(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k orders (default 10) with the most stored message rows."""
    return P.top_orders_by_messages(_m(spark, tables_dir), k)


def top_couriers_by_city(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per city, the five couriers who chatted on the most orders there."""
    return P.top_couriers_by_city(_m(spark, tables_dir), _o(spark, tables_dir), k)


def courier_customer_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Courier and customer pairs who chatted on two or more orders."""
    return P.courier_customer_pairs(_m(spark, tables_dir))


def customer_first_contact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's first conversation: the order with the earliest start."""
    return P.customer_first_contact(_m(spark, tables_dir))


def courier_response_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per courier: orders, customer-first orders, unanswered orders, mean reply seconds."""
    return P.courier_response_stats(_m(spark, tables_dir))


def orphan_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with messages but no order row (the summary drops them)."""
    return Q.orphan_messages(_m(spark, tables_dir), _o(spark, tables_dir))


def orders_without_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with an order row but no chat message."""
    return Q.orders_without_messages(_m(spark, tables_dir), _o(spark, tables_dir))


def duplicate_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chatted orders with two or more order rows, which inflate or split their summary."""
    return Q.duplicate_order_rows(_m(spark, tables_dir), _o(spark, tables_dir))


def order_city_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order: smallest non-null city, rows, distinct cities, conflict flag."""
    return Q.order_city_resolution(_o(spark, tables_dir))


def order_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids used by more than one customer, with the sorted customer ids."""
    return Q.order_id_collisions(_m(spark, tables_dir))


def direction_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose sender and recipient ids contradict the sender's role."""
    return Q.direction_mismatch(_m(spark, tables_dir))


def start_flag_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose start flag is missing, repeated, or not on the earliest message."""
    return Q.start_flag_anomalies(_m(spark, tables_dir))


def sender_type_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sender values with counts and the roles the summary gives them."""
    return Q.sender_type_census(_m(spark, tables_dir))


def message_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per expectation of the message table, every rule listed."""
    return Q.message_validation(_m(spark, tables_dir))


def stage_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stage value: orders that ever show it and rows with it."""
    return Q.stage_funnel(_m(spark, tables_dir))


def time_to_delivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: seconds from the first message to the first one showing DELIVERED."""
    return Q.time_to_delivered(_m(spark, tables_dir), _o(spark, tables_dir))


def city_code_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City codes that differ only by case, padding or invisible characters."""
    return Q.city_code_variants(_o(spark, tables_dir))


def customer_return_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cohorts of customers by their first chat, and how many chat again in each later week."""
    return P.customer_return_cohorts(_m(spark, tables_dir))
