-- Nearest-rank percentiles by counting: smallest d with at least p percent of delays <= d.
WITH s AS ({{summary}}),
d AS (SELECT city_code, first_responsetime_delay_seconds AS d FROM s WHERE first_responsetime_delay_seconds IS NOT NULL),
r AS (SELECT city_code, d, count(*) OVER (PARTITION BY city_code ORDER BY d RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             count(*) OVER (PARTITION BY city_code) AS n FROM d)
SELECT city_code, max(n), min(d) FILTER (WHERE cum * 100 >= n * 50), min(d) FILTER (WHERE cum * 100 >= n * 90),
       min(d) FILTER (WHERE cum * 100 >= n * 99), max(d)
FROM r GROUP BY city_code
