SELECT customer_id, sum(everyday_points)::BIGINT AS points FROM scored_items GROUP BY ALL
