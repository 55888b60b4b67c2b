SELECT customer_id, count(product_name) AS items, sum(price)::BIGINT AS total_spent
FROM scored_items
WHERE order_date < join_date
GROUP BY ALL
