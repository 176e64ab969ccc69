SELECT courierId, CAST(timezone('UTC', messageSentTime) AS DATE), count(DISTINCT orderId), count(*) FILTER (WHERE contains(senderAppType, 'Courier')), count(*)
FROM chat_messages WHERE courierId IS NOT NULL AND messageSentTime IS NOT NULL GROUP BY 1, 2
