WITH s AS (SELECT orderId, min(senderAppType) FILTER (WHERE chatStartedByMessage
                  AND (contains(senderAppType, 'Courier') OR contains(senderAppType, 'Customer'))) AS st
           FROM chat_messages GROUP BY orderId)
SELECT orderId, CASE WHEN st IS NULL THEN 'Unknown' WHEN contains(st, 'Customer') THEN 'Customer' ELSE 'Courier' END FROM s
