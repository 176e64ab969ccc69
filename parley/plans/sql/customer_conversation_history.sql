SELECT customerId, count(DISTINCT orderId), count(*), count(*) FILTER (WHERE contains(senderAppType, 'Customer')),
       min(messageSentTime), max(messageSentTime)
FROM chat_messages GROUP BY customerId
