SELECT orderId, count(*), min(cityCode) FROM chat_orders
WHERE orderId NOT IN (SELECT orderId FROM chat_messages) GROUP BY orderId
