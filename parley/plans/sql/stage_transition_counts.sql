-- Consecutive pairs with one window per order (the Spark job splits hot orders by minute).
WITH d AS (SELECT DISTINCT * FROM chat_messages WHERE messageSentTime IS NOT NULL),
p AS (SELECT orderId, lag(orderStage) OVER w AS f, orderStage AS t, row_number() OVER w AS rn
      FROM d WINDOW w AS (PARTITION BY orderId ORDER BY messageSentTime, orderStage NULLS FIRST))
SELECT f, t, count(*), count(DISTINCT orderId) FROM p WHERE rn > 1 GROUP BY f, t
