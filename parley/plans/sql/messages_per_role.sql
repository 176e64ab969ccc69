SELECT orderId, count(*) FILTER (WHERE contains(senderAppType, 'Courier')), count(*) FILTER (WHERE contains(senderAppType, 'Customer'))
FROM chat_messages GROUP BY orderId
