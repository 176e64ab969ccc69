WITH s AS ({{summary}})
SELECT city_code, CAST(timezone('UTC', conversation_started_at) AS DATE) AS start_date, count(*) AS n_conversations,
       CAST(sum(num_messages_courier) AS BIGINT), CAST(sum(num_messages_customer) AS BIGINT),
       count(*) FILTER (WHERE first_message_by = 'Customer'), count(*) FILTER (WHERE first_message_by = 'Courier'),
       count(*) FILTER (WHERE first_message_by = 'Unknown'), count(first_responsetime_delay_seconds),
       avg(first_responsetime_delay_seconds)
FROM s WHERE conversation_started_at IS NOT NULL GROUP BY 1, 2
