WITH s AS ({{summary}}),
g AS (SELECT city_code, last_message_order_stage, count(*) AS n FROM s GROUP BY ALL)
SELECT city_code, last_message_order_stage, n, n / sum(n) OVER (PARTITION BY city_code) FROM g
