WITH s AS (SELECT courierId, orderId, min(messageSentTime) AS a, max(messageSentTime) AS b FROM chat_messages
           WHERE courierId IS NOT NULL AND messageSentTime IS NOT NULL GROUP BY ALL),
e AS (SELECT courierId, a AS t, 1 AS d FROM s UNION ALL SELECT courierId, b, -1 FROM s),
r AS (SELECT courierId, sum(d) OVER (PARTITION BY courierId ORDER BY t, d DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS o FROM e)
SELECT courierId, (SELECT count(*) FROM s WHERE s.courierId = r.courierId), CAST(max(o) AS BIGINT) FROM r GROUP BY courierId
