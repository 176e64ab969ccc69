SELECT orderId, max(messageSentTime),
       (SELECT orderStage FROM chat_messages m2 WHERE m2.orderId = m.orderId
        ORDER BY messageSentTime DESC NULLS LAST, orderStage DESC NULLS LAST LIMIT 1),
       count(*)
FROM chat_messages m GROUP BY orderId
