SELECT date_trunc('month', order_date)::DATE AS month_start,
       coalesce(sum(10 * price), 0)::BIGINT AS base_points,
       coalesce(sum(10 * price) FILTER (product_name = 'sushi'), 0)::BIGINT AS product_bonus,
       coalesce(sum(10 * price) FILTER (points <> everyday_points), 0)::BIGINT AS promotion_bonus
FROM scored_items
WHERE enrolled
GROUP BY ALL
