WITH d AS (SELECT DISTINCT * FROM chat_messages),
o AS (SELECT orderId, count(*) FILTER (WHERE chatStartedByMessage) AS nf, count(*) AS n, min(messageSentTime) AS e,
             min(messageSentTime) FILTER (WHERE chatStartedByMessage) AS ef FROM d GROUP BY orderId),
x AS (SELECT orderId, nf, n, CASE WHEN nf = 0 OR e IS NULL THEN NULL ELSE coalesce(ef = e, false) END AS fe FROM o)
SELECT * FROM x WHERE nf <> 1 OR fe = false
