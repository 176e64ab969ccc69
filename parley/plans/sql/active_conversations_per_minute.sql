WITH s AS (SELECT orderId, epoch_us(min(messageSentTime)) // 60000000 AS a, epoch_us(max(messageSentTime)) // 60000000 AS b
           FROM chat_messages WHERE messageSentTime IS NOT NULL GROUP BY orderId),
m AS (SELECT unnest(range(a, b + 1)) AS minute FROM s)
SELECT make_timestamptz(minute * 60000000), count(*) FROM m GROUP BY minute
