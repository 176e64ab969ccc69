SELECT orderId, count(DISTINCT customerId), list_sort(list(DISTINCT customerId)), count(*) FROM chat_messages
GROUP BY orderId HAVING count(DISTINCT customerId) >= 2
