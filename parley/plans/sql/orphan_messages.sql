SELECT orderId, count(*), min(messageSentTime), max(messageSentTime) FROM chat_messages
WHERE orderId NOT IN (SELECT orderId FROM chat_orders) GROUP BY orderId
