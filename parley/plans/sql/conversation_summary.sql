-- Conversation summary computed join-first: every (order row, message row)
-- pair of an order, grouped by order and city. Written independently of the
-- aggregate-first Spark plan so the two can check each other.
WITH pairs AS (
    SELECT o.orderId, o.cityCode, m.senderAppType, m.chatStartedByMessage,
           m.orderStage, m.messageSentTime,
           coalesce(contains(m.senderAppType, 'Courier'), false) AS is_courier,
           coalesce(contains(m.senderAppType, 'Customer'), false) AS is_customer
    FROM chat_orders o JOIN chat_messages m ON o.orderId = m.orderId
),
latest AS (
    SELECT orderId, orderStage AS last_stage
    FROM (
        SELECT orderId, orderStage,
               row_number() OVER (PARTITION BY orderId
                                  ORDER BY messageSentTime DESC NULLS LAST,
                                           orderStage DESC NULLS LAST) AS rn
        FROM chat_messages
    ) WHERE rn = 1
),
grouped AS (
    SELECT orderId, cityCode,
           min(messageSentTime) FILTER (WHERE is_courier) AS first_courier_message,
           min(messageSentTime) FILTER (WHERE is_customer) AS first_customer_message,
           CAST(count(*) FILTER (WHERE is_courier) AS BIGINT) AS num_messages_courier,
           CAST(count(*) FILTER (WHERE is_customer) AS BIGINT) AS num_messages_customer,
           min(senderAppType) FILTER (WHERE chatStartedByMessage AND (is_courier OR is_customer)) AS starter,
           min(messageSentTime) AS conversation_started_at,
           max(messageSentTime) AS last_message_time
    FROM pairs GROUP BY orderId, cityCode
)
SELECT g.orderId AS order_id, g.cityCode AS city_code,
       g.first_courier_message, g.first_customer_message,
       g.num_messages_courier, g.num_messages_customer,
       CASE WHEN g.starter IS NULL THEN 'Unknown'
            WHEN contains(g.starter, 'Customer') THEN 'Customer'
            ELSE 'Courier' END AS first_message_by,
       g.conversation_started_at,
       CAST(abs(epoch_us(g.first_customer_message) - epoch_us(g.first_courier_message)) // 1000000 AS BIGINT)
           AS first_responsetime_delay_seconds,
       g.last_message_time,
       l.last_stage AS last_message_order_stage
FROM grouped g LEFT JOIN latest l ON g.orderId = l.orderId
