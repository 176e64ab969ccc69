SELECT timezone('UTC', date_trunc('hour', timezone('UTC', messageSentTime))), count(*),
       count(*) FILTER (WHERE contains(senderAppType, 'Courier')), count(*) FILTER (WHERE contains(senderAppType, 'Customer')),
       count(*) FILTER (WHERE NOT coalesce(contains(senderAppType, 'Courier'), false) AND NOT coalesce(contains(senderAppType, 'Customer'), false)),
       count(DISTINCT orderId)
FROM chat_messages WHERE messageSentTime IS NOT NULL GROUP BY 1
