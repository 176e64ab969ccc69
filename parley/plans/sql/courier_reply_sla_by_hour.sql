WITH s AS ({{summary}}),
f AS (
    SELECT city_code, first_customer_message AS c, first_courier_message AS k,
           epoch_us(first_courier_message) - epoch_us(first_customer_message) AS w
    FROM s WHERE first_customer_message IS NOT NULL
      AND (first_courier_message IS NULL OR first_customer_message < first_courier_message)
)
SELECT city_code, CAST((epoch_us(c) % 86400000000 + 86400000000) % 86400000000 // 3600000000 AS INTEGER) AS h,
       count(*) AS n,
       count(*) FILTER (WHERE k IS NOT NULL AND w <= 60000000) / count(*),
       count(*) FILTER (WHERE k IS NOT NULL AND w <= 300000000) / count(*),
       count(*) FILTER (WHERE k IS NOT NULL AND w <= 900000000) / count(*)
FROM f GROUP BY city_code, h
