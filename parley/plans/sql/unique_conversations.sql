-- Summary with exact repeated messages counted once and one city per order.
WITH m AS (SELECT DISTINCT * FROM chat_messages),
city AS (SELECT orderId, min(cityCode) AS cityCode FROM chat_orders GROUP BY orderId),
pairs AS (
    SELECT c.orderId, c.cityCode, m.senderAppType, m.chatStartedByMessage, m.orderStage, m.messageSentTime,
           coalesce(contains(m.senderAppType, 'Courier'), false) AS is_courier,
           coalesce(contains(m.senderAppType, 'Customer'), false) AS is_customer
    FROM city c JOIN m ON c.orderId = m.orderId
),
latest AS (
    SELECT orderId, orderStage AS last_stage FROM (
        SELECT orderId, orderStage, row_number() OVER (PARTITION BY orderId
            ORDER BY messageSentTime DESC NULLS LAST, orderStage DESC NULLS LAST) AS rn FROM m) WHERE rn = 1
),
g AS (
    SELECT orderId, cityCode,
           min(messageSentTime) FILTER (WHERE is_courier) AS fc, min(messageSentTime) FILTER (WHERE is_customer) AS fu,
           CAST(count(*) FILTER (WHERE is_courier) AS BIGINT) AS nc, CAST(count(*) FILTER (WHERE is_customer) AS BIGINT) AS nu,
           min(senderAppType) FILTER (WHERE chatStartedByMessage AND (is_courier OR is_customer)) AS starter,
           min(messageSentTime) AS st, max(messageSentTime) AS lt
    FROM pairs GROUP BY orderId, cityCode
)
SELECT g.orderId, g.cityCode, fc, fu, nc, nu,
       CASE WHEN starter IS NULL THEN 'Unknown' WHEN contains(starter, 'Customer') THEN 'Customer' ELSE 'Courier' END,
       st, CAST(abs(epoch_us(fu) - epoch_us(fc)) // 1000000 AS BIGINT), lt, l.last_stage
FROM g LEFT JOIN latest l ON g.orderId = l.orderId
