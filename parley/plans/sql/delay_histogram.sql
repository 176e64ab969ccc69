WITH s AS ({{summary}})
SELECT first_message_by,
       CASE WHEN first_responsetime_delay_seconds < 10 THEN '0-9' WHEN first_responsetime_delay_seconds < 30 THEN '10-29'
            WHEN first_responsetime_delay_seconds < 60 THEN '30-59' WHEN first_responsetime_delay_seconds < 300 THEN '60-299'
            WHEN first_responsetime_delay_seconds < 3600 THEN '300-3599' ELSE '3600+' END AS bucket,
       count(*)
FROM s WHERE first_responsetime_delay_seconds IS NOT NULL GROUP BY ALL
