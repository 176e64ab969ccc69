SELECT senderAppType, count(*), count(DISTINCT orderId), contains(senderAppType, 'Courier'), contains(senderAppType, 'Customer')
FROM chat_messages GROUP BY senderAppType
