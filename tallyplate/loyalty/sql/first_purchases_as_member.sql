SELECT customer_id, order_date, product_name
FROM scored_items
WHERE order_date >= join_date
QUALIFY order_date = min(order_date) OVER (PARTITION BY customer_id)
