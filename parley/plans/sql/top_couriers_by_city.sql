WITH p AS (SELECT DISTINCT o.cityCode, m.courierId, m.orderId FROM chat_messages m JOIN chat_orders o ON m.orderId = o.orderId
           WHERE m.courierId IS NOT NULL),
c AS (SELECT cityCode, courierId, count(*) AS n FROM p GROUP BY ALL)
SELECT cityCode, CAST(row_number() OVER (PARTITION BY cityCode ORDER BY n DESC, courierId) AS INTEGER) AS r, courierId, n
FROM c QUALIFY r <= 5
