SELECT courierId, customerId, count(DISTINCT orderId), min(messageSentTime), max(messageSentTime)
FROM chat_messages WHERE courierId IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT orderId) >= 2
