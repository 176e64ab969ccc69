WITH s AS ({{summary}})
SELECT city_code, count(*), count(*) FILTER (WHERE last_message_order_stage = 'CANCELLED'),
       count(*) FILTER (WHERE last_message_order_stage = 'FAILED'),
       (count(*) FILTER (WHERE last_message_order_stage IN ('CANCELLED', 'FAILED'))) / count(*)
FROM s GROUP BY city_code
