SELECT *, sum(points) OVER (PARTITION BY customer_id ORDER BY order_date)::BIGINT AS balance
FROM (
    SELECT customer_id, order_date, sum(coalesce(points, 0))::BIGINT AS points
    FROM scored_items WHERE enrolled AND order_date IS NOT NULL GROUP BY ALL
)
