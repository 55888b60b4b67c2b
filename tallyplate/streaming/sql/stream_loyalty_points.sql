SELECT customer_id, count(*) AS items, sum(coalesce(points, 0))::BIGINT AS points
FROM scored_items
WHERE customer_id IS NOT NULL
GROUP BY ALL
