SELECT customer_id, order_date, product_id, product_name,
       rank() OVER by_day AS date_rank,
       dense_rank() OVER by_day AS day_number,
       row_number() OVER (PARTITION BY customer_id ORDER BY order_date, product_id) AS position
FROM items
WINDOW by_day AS (PARTITION BY customer_id ORDER BY order_date)
