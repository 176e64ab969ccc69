WITH d AS (SELECT DISTINCT * FROM chat_messages WHERE messageSentTime IS NOT NULL
           AND coalesce(contains(senderAppType, 'Courier'), false) <> coalesce(contains(senderAppType, 'Customer'), false)),
s AS (SELECT orderId, messageSentTime, senderAppType,
             CASE WHEN contains(senderAppType, 'Courier') THEN 'Courier' ELSE 'Customer' END AS side FROM d),
p AS (SELECT *, lag(side) OVER w AS prev, row_number() OVER w AS rn FROM s
      WINDOW w AS (PARTITION BY orderId ORDER BY messageSentTime, senderAppType))
SELECT orderId, count(*), count(*) FILTER (WHERE prev IS NULL OR prev <> side), max(side) FILTER (WHERE rn = 1)
FROM p GROUP BY orderId
