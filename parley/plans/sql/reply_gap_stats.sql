WITH d AS (SELECT DISTINCT * FROM chat_messages WHERE messageSentTime IS NOT NULL),
s AS (SELECT *, CASE WHEN coalesce(contains(senderAppType, 'Courier'), false) AND coalesce(contains(senderAppType, 'Customer'), false) THEN 'Both'
                     WHEN coalesce(contains(senderAppType, 'Courier'), false) THEN 'Courier'
                     WHEN coalesce(contains(senderAppType, 'Customer'), false) THEN 'Customer' ELSE 'None' END AS side FROM d),
p AS (SELECT side, lag(side) OVER w AS prev_side, messageSentTime, lag(messageSentTime) OVER w AS prev_t FROM s
      WINDOW w AS (PARTITION BY orderId ORDER BY messageSentTime, senderAppType NULLS FIRST, orderStage NULLS FIRST))
SELECT prev_side, side, count(*), avg((epoch_us(messageSentTime) - epoch_us(prev_t)) / 1e6),
       max((epoch_us(messageSentTime) - epoch_us(prev_t)) / 1e6)
FROM p WHERE prev_t IS NOT NULL GROUP BY 1, 2
