WITH l AS (SELECT orderId, count(*) AS n FROM (SELECT DISTINCT * FROM chat_messages) GROUP BY orderId)
SELECT n, count(*) FROM l GROUP BY n
