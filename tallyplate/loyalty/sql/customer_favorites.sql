SELECT customer_id, product_name
FROM (SELECT customer_id, product_name, count(product_name) AS times FROM items GROUP BY ALL)
QUALIFY times = max(times) OVER (PARTITION BY customer_id)
