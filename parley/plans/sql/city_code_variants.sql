WITH s AS (
    SELECT cityCode, upper(regexp_replace(regexp_replace(regexp_replace(cityCode, '\p{Cf}', '', 'g'), '\x{00A0}', ' ', 'g'),
                                          '^[ \t]+|[ \t]+$', '', 'g')) AS folded
    FROM chat_orders WHERE cityCode IS NOT NULL
)
SELECT folded, count(DISTINCT cityCode), list_sort(list(DISTINCT cityCode)), count(*)
FROM s GROUP BY folded HAVING count(DISTINCT cityCode) >= 2
