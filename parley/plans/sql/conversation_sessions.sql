WITH d AS (SELECT DISTINCT * FROM chat_messages WHERE messageSentTime IS NOT NULL),
p AS (SELECT *, lag(messageSentTime) OVER w AS prev FROM d
      WINDOW w AS (PARTITION BY orderId ORDER BY messageSentTime, senderAppType NULLS FIRST, orderStage NULLS FIRST)),
n AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(messageSentTime) - epoch_us(prev) >= 1800000000 THEN 1 ELSE 0 END)
             OVER (PARTITION BY orderId ORDER BY messageSentTime, senderAppType NULLS FIRST, orderStage NULLS FIRST
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM p)
SELECT orderId, CAST(session_no AS INTEGER), min(messageSentTime), max(messageSentTime), count(*),
       count(*) FILTER (WHERE contains(senderAppType, 'Courier')), count(*) FILTER (WHERE contains(senderAppType, 'Customer'))
FROM n GROUP BY 1, 2
