WITH f AS (SELECT orderId, min(messageSentTime) FILTER (WHERE contains(senderAppType, 'Courier')) AS k,
                  min(messageSentTime) FILTER (WHERE contains(senderAppType, 'Customer')) AS c
           FROM chat_messages GROUP BY orderId)
SELECT orderId, CAST(abs(epoch_us(c) - epoch_us(k)) // 1000000 AS BIGINT) FROM f
