SELECT orderId, min(messageSentTime) FILTER (WHERE contains(senderAppType, 'Courier')),
       min(messageSentTime) FILTER (WHERE contains(senderAppType, 'Customer'))
FROM chat_messages GROUP BY orderId
