SELECT orderStage, count(DISTINCT orderId), count(*) FROM chat_messages GROUP BY orderStage
