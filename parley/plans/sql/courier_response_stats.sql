WITH o AS (SELECT orderId, min(courierId) AS k, min(messageSentTime) FILTER (WHERE contains(senderAppType, 'Customer')) AS c,
                  min(messageSentTime) FILTER (WHERE contains(senderAppType, 'Courier')) AS r
           FROM chat_messages GROUP BY orderId)
SELECT k, count(*), count(*) FILTER (WHERE c IS NOT NULL AND (r IS NULL OR c < r)),
       count(*) FILTER (WHERE c IS NOT NULL AND r IS NULL),
       avg(CASE WHEN c < r THEN (epoch_us(r) - epoch_us(c)) // 1000000 END)
FROM o WHERE k IS NOT NULL GROUP BY k
