WITH m AS (SELECT *, coalesce(contains(senderAppType, 'Courier'), false) AS c, coalesce(contains(senderAppType, 'Customer'), false) AS u
           FROM chat_messages),
rules AS (
    SELECT 'sender_null' AS rule, count(*) FILTER (WHERE senderAppType IS NULL) AS n FROM m
    UNION ALL SELECT 'sender_na', count(*) FILTER (WHERE senderAppType = 'N/A') FROM m
    UNION ALL SELECT 'sender_no_role', count(*) FILTER (WHERE senderAppType IS NOT NULL AND NOT c AND NOT u) FROM m
    UNION ALL SELECT 'sender_both_roles', count(*) FILTER (WHERE c AND u) FROM m
    UNION ALL SELECT 'stage_null', count(*) FILTER (WHERE orderStage IS NULL) FROM m
    UNION ALL SELECT 'stage_na', count(*) FILTER (WHERE orderStage = 'N/A') FROM m
    UNION ALL SELECT 'flag_null', count(*) FILTER (WHERE chatStartedByMessage IS NULL) FROM m
    UNION ALL SELECT 'time_null', count(*) FILTER (WHERE messageSentTime IS NULL) FROM m
    UNION ALL SELECT 'courier_null', count(*) FILTER (WHERE courierId IS NULL) FROM m
    UNION ALL SELECT 'party_null', count(*) FILTER (WHERE fromId IS NULL OR toId IS NULL) FROM m
    UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM chat_messages) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chat_messages))
)
SELECT rule, CAST(n AS BIGINT) FROM rules
