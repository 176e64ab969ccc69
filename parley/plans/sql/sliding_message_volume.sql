WITH w AS (
    SELECT orderId, (epoch_us(messageSentTime) // 300000000 - k) * 300000000 AS ws
    FROM chat_messages, range(3) t(k) WHERE messageSentTime IS NOT NULL
)
SELECT make_timestamptz(ws), make_timestamptz(ws + 900000000), count(*), count(DISTINCT orderId) FROM w GROUP BY ws
