SELECT orderId, senderAppType, messageSentTime, contains(senderAppType, 'Courier'), contains(senderAppType, 'Customer'),
       coalesce(chatStartedByMessage, false)
       AND coalesce(contains(senderAppType, 'Courier') OR contains(senderAppType, 'Customer'), false)
FROM chat_messages
