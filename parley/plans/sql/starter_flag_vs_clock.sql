-- Keys whose flag-based and time-based starter labels differ.
WITH base AS ({{summary}}),
firsts AS (
    SELECT orderId, senderAppType AS s FROM (
        SELECT orderId, senderAppType, row_number() OVER (PARTITION BY orderId ORDER BY messageSentTime, senderAppType) AS rn
        FROM chat_messages
        WHERE messageSentTime IS NOT NULL AND (contains(senderAppType, 'Courier') OR contains(senderAppType, 'Customer'))
    ) WHERE rn = 1
),
both_labels AS (
    SELECT b.order_id, b.city_code, b.first_message_by AS by_flag,
           CASE WHEN f.s IS NULL THEN 'Unknown' WHEN contains(f.s, 'Customer') THEN 'Customer' ELSE 'Courier' END AS by_time
    FROM base b LEFT JOIN firsts f ON b.order_id = f.orderId
)
SELECT * FROM both_labels WHERE by_flag <> by_time
