WITH o AS (SELECT orderId, count(*) AS n, count(DISTINCT coalesce(cityCode, chr(0) || 'null')) AS nc FROM chat_orders GROUP BY orderId HAVING count(*) >= 2),
m AS (SELECT orderId, count(*) AS nm FROM chat_messages GROUP BY orderId)
SELECT o.orderId, n, nc, nm FROM o JOIN m ON o.orderId = m.orderId
