-- Summary whose starter is the earliest timestamped message with a role (ties: smallest sender).
WITH base AS ({{summary}}),
firsts AS (
    SELECT orderId, senderAppType AS s FROM (
        SELECT orderId, senderAppType, row_number() OVER (PARTITION BY orderId ORDER BY messageSentTime, senderAppType) AS rn
        FROM chat_messages
        WHERE messageSentTime IS NOT NULL AND (contains(senderAppType, 'Courier') OR contains(senderAppType, 'Customer'))
    ) WHERE rn = 1
)
SELECT b.order_id, b.city_code, b.first_courier_message, b.first_customer_message, b.num_messages_courier,
       b.num_messages_customer,
       CASE WHEN f.s IS NULL THEN 'Unknown' WHEN contains(f.s, 'Customer') THEN 'Customer' ELSE 'Courier' END,
       b.conversation_started_at, b.first_responsetime_delay_seconds, b.last_message_time, b.last_message_order_stage
FROM base b LEFT JOIN firsts f ON b.order_id = f.orderId
