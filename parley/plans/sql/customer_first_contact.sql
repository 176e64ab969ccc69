WITH s AS (SELECT customerId, orderId, min(messageSentTime) AS t FROM chat_messages WHERE messageSentTime IS NOT NULL GROUP BY ALL)
SELECT customerId, arg_min(orderId, (t, orderId)), min(t), count(*) FROM s GROUP BY customerId
