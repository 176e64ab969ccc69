WITH s AS ({{summary}})
SELECT order_id, city_code, first_message_by, first_responsetime_delay_seconds, conversation_started_at
FROM s WHERE first_responsetime_delay_seconds > 300
