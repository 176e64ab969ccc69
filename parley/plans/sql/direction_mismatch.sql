WITH c AS (SELECT *, contains(senderAppType, 'Courier') AS is_c FROM chat_messages
           WHERE coalesce(contains(senderAppType, 'Courier'), false) <> coalesce(contains(senderAppType, 'Customer'), false)
             AND courierId IS NOT NULL AND fromId IS NOT NULL AND toId IS NOT NULL),
e AS (SELECT *, CASE WHEN is_c THEN courierId ELSE customerId END AS ef, CASE WHEN is_c THEN customerId ELSE courierId END AS et FROM c)
SELECT orderId, senderAppType, courierId, customerId, fromId, toId, messageSentTime,
       CASE WHEN fromId = et AND toId = ef THEN 'swapped' ELSE 'other' END
FROM e WHERE NOT (fromId = ef AND toId = et)
