WITH o AS (SELECT orderId, min(messageSentTime) AS s, min(messageSentTime) FILTER (WHERE orderStage = 'DELIVERED') AS d
           FROM chat_messages WHERE messageSentTime IS NOT NULL GROUP BY orderId),
c AS (SELECT orderId, min(cityCode) AS city FROM chat_orders GROUP BY orderId)
SELECT o.orderId, c.city, s, d, CAST((epoch_us(d) - epoch_us(s)) // 1000000 AS BIGINT)
FROM o LEFT JOIN c ON o.orderId = c.orderId WHERE d IS NOT NULL
