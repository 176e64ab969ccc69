WITH c AS (SELECT orderId, count(*) AS n, count(DISTINCT customerId) AS nc FROM chat_messages GROUP BY orderId)
SELECT CAST(row_number() OVER (ORDER BY n DESC, orderId) AS INTEGER) AS r, orderId, n, nc FROM c QUALIFY r <= 10
