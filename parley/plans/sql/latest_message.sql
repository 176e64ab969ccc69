SELECT orderId, messageSentTime, orderStage FROM (
    SELECT orderId, max(messageSentTime) OVER (PARTITION BY orderId) AS mx, messageSentTime, orderStage,
           row_number() OVER (PARTITION BY orderId ORDER BY messageSentTime DESC NULLS LAST, orderStage DESC NULLS LAST) AS rn
    FROM chat_messages
) WHERE rn = 1
