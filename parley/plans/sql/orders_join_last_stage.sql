WITH l AS (
    SELECT orderId, messageSentTime, orderStage FROM (
        SELECT orderId, messageSentTime, orderStage,
               row_number() OVER (PARTITION BY orderId ORDER BY messageSentTime DESC NULLS LAST, orderStage DESC NULLS LAST) AS rn
        FROM chat_messages) WHERE rn = 1
)
SELECT o.orderId, o.cityCode, l.messageSentTime, l.orderStage FROM chat_orders o LEFT JOIN l ON o.orderId = l.orderId
