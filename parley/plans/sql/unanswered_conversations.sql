WITH s AS ({{summary}})
SELECT order_id, city_code,
       CASE WHEN first_courier_message IS NULL THEN 'Courier' ELSE 'Customer' END,
       CASE WHEN first_courier_message IS NULL THEN num_messages_customer ELSE num_messages_courier END,
       conversation_started_at, last_message_time, last_message_order_stage
FROM s WHERE (first_courier_message IS NULL) <> (first_customer_message IS NULL)
