"""Declared schemas of the chat tables and the payload keys they come from."""

from pyspark.sql import types as T

# Column order of the message table, as the stream's message schema declares it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("senderAppType", T.StringType()),
        T.StructField("courierId", T.LongType()),
        T.StructField("fromId", T.LongType()),
        T.StructField("toId", T.LongType()),
        T.StructField("chatStartedByMessage", T.BooleanType()),
        T.StructField("orderId", T.LongType()),
        T.StructField("orderStage", T.StringType()),
        T.StructField("customerId", T.LongType()),
        T.StructField("messageSentTime", T.TimestampType()),
    ]
)

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("cityCode", T.StringType()),
        T.StructField("orderId", T.LongType()),
    ]
)

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]
ORDER_COLUMNS = [f.name for f in ORDER_SCHEMA.fields]

# The ten payload keys the ingest understands, in the order decoded output lists them.
KNOWN_KEYS = [
    "orderId",
    "customerId",
    "courierId",
    "fromId",
    "toId",
    "senderAppType",
    "chatStartedByMessage",
    "orderStage",
    "messageSentTime",
    "cityCode",
]

INTEGER_KEYS = ["orderId", "customerId", "courierId", "fromId", "toId"]
STRING_KEYS = ["senderAppType", "orderStage", "cityCode"]
BOOLEAN_KEYS = ["chatStartedByMessage"]
TIMESTAMP_KEYS = ["messageSentTime"]

# Value a message or order row gets when its payload lacks the key entirely.
# An explicit JSON null is not "absent" and stays null.
ABSENT_DEFAULTS = {
    "senderAppType": "N/A",
    "orderStage": "N/A",
    "chatStartedByMessage": False,
    "cityCode": "N/A",
}

# The eleven columns of the per-order conversation summary.
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("city_code", T.StringType()),
        T.StructField("first_courier_message", T.TimestampType()),
        T.StructField("first_customer_message", T.TimestampType()),
        T.StructField("num_messages_courier", T.LongType()),
        T.StructField("num_messages_customer", T.LongType()),
        T.StructField("first_message_by", T.StringType()),
        T.StructField("conversation_started_at", T.TimestampType()),
        T.StructField("first_responsetime_delay_seconds", T.LongType()),
        T.StructField("last_message_time", T.TimestampType()),
        T.StructField("last_message_order_stage", T.StringType()),
    ]
)
SUMMARY_COLUMNS = [f.name for f in SUMMARY_SCHEMA.fields]
SUMMARY_KEY = ["order_id", "city_code"]

MESSAGES_TABLE = "chat_messages"
ORDERS_TABLE = "chat_orders"
QUARANTINE_TABLE = "chat_rejects"
SUMMARY_VIEW = "customer_courier_conversations"
