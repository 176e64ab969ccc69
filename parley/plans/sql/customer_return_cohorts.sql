WITH w AS (SELECT DISTINCT customerId, CAST(date_trunc('week', messageSentTime AT TIME ZONE 'UTC') AS DATE) AS week
           FROM chat_messages WHERE messageSentTime IS NOT NULL),
f AS (SELECT customerId, min(week) AS cohort FROM w GROUP BY ALL),
s AS (SELECT cohort, count(*) AS size FROM f GROUP BY ALL)
SELECT cohort, CAST((week - cohort) // 7 AS INTEGER), any_value(size), count(*), count(*) / any_value(size)
FROM w JOIN f USING (customerId) JOIN s USING (cohort) GROUP BY ALL
