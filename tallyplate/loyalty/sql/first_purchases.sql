SELECT customer_id, product_name
FROM items
QUALIFY order_date IS NOT DISTINCT FROM min(order_date) OVER (PARTITION BY customer_id)
