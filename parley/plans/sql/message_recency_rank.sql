SELECT *, CAST(row_number() OVER (PARTITION BY orderId ORDER BY messageSentTime DESC NULLS LAST, orderStage DESC NULLS LAST,
       senderAppType NULLS FIRST, courierId NULLS FIRST, fromId NULLS FIRST, toId NULLS FIRST,
       chatStartedByMessage NULLS FIRST, customerId NULLS FIRST) AS INTEGER)
FROM chat_messages
