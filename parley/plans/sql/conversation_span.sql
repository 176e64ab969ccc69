SELECT orderId, min(messageSentTime), max(messageSentTime) FROM chat_messages GROUP BY orderId
