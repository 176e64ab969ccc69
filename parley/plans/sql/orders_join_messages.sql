SELECT o.orderId, o.cityCode, m.senderAppType, m.chatStartedByMessage, m.orderStage, m.messageSentTime
FROM chat_orders o JOIN chat_messages m ON o.orderId = m.orderId
