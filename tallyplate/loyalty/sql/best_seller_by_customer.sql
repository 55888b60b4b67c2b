WITH sold AS (
    SELECT product_id, count(*) AS times FROM purchases WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT customer_id, product_name, count(product_name) AS purchases
FROM items
WHERE product_id = (SELECT min(product_id) FROM sold WHERE times = (SELECT max(times) FROM sold))
GROUP BY ALL
