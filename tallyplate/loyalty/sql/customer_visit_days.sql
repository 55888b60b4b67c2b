SELECT customer_id, count(order_date) AS visit_days
FROM (SELECT DISTINCT customer_id, order_date FROM purchases)
GROUP BY ALL
