WITH s AS ({{summary}}),
agg AS (
    SELECT 'city_starter' AS level, city_code, first_message_by, count(*) AS n, sum(num_messages_courier) AS c,
           sum(num_messages_customer) AS u, count(first_responsetime_delay_seconds) AS a FROM s GROUP BY city_code, first_message_by
    UNION ALL
    SELECT 'city', city_code, NULL, count(*), sum(num_messages_courier), sum(num_messages_customer),
           count(first_responsetime_delay_seconds) FROM s GROUP BY city_code
    UNION ALL
    SELECT 'all', NULL, NULL, count(*), sum(num_messages_courier), sum(num_messages_customer),
           count(first_responsetime_delay_seconds) FROM s
)
SELECT level, city_code, first_message_by, n, CAST(c AS BIGINT), CAST(u AS BIGINT), a FROM agg
