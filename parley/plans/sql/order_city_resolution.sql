SELECT orderId, min(cityCode), count(*), count(DISTINCT cityCode), count(DISTINCT cityCode) > 1 FROM chat_orders GROUP BY orderId
