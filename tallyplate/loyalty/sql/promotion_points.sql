SELECT customer_id, sum(points)::BIGINT AS points
FROM scored_items
WHERE enrolled AND order_date < DATE '2021-02-01'
GROUP BY ALL
