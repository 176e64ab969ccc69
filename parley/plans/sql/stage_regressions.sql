WITH staged AS (
    SELECT DISTINCT orderId, messageSentTime AS t, orderStage AS stage,
           CASE WHEN orderStage = 'PENDING' THEN 1
                WHEN orderStage IN ('ACCEPTED', 'PROCESSING', 'AWAITING_PICKUP') THEN 2
                WHEN orderStage IN ('IN_TRANSIT', 'ON_ROUTE', 'OUT_FOR_DELIVERY') THEN 3
                WHEN orderStage IN ('DELIVERED', 'COMPLETED', 'CANCELLED', 'FAILED', 'RETURNED') THEN 4 END AS phase
    FROM chat_messages
    WHERE messageSentTime IS NOT NULL
), paired AS (
    SELECT orderId, stage, t, phase,
           lag(stage) OVER w AS from_stage, lag(t) OVER w AS from_time, lag(phase) OVER w AS from_phase
    FROM staged
    WHERE phase IS NOT NULL
    WINDOW w AS (PARTITION BY orderId ORDER BY t, phase, stage)
)
SELECT orderId AS order_id, from_stage, stage AS to_stage, from_time, t AS to_time
FROM paired
WHERE phase < from_phase
