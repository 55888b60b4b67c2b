WITH presence AS (
    SELECT customer_id, count(DISTINCT order_date) AS visit_days,
           min(order_date) AS first_date, max(order_date) AS last_date
    FROM purchases GROUP BY ALL
), totals AS (
    SELECT customer_id, count(*) AS items, sum(price) AS spent, sum(everyday_points) AS points
    FROM scored_items GROUP BY ALL
), best AS (
    SELECT customer_id, product_name
    FROM items WHERE product_name IS NOT NULL GROUP BY customer_id, product_name
    QUALIFY count(*) = max(count(*)) OVER (PARTITION BY customer_id)
), liked AS (
    SELECT customer_id, list(product_name ORDER BY product_name) AS favorites FROM best GROUP BY ALL
)
SELECT customer_id, customer_id IN (SELECT customer_id FROM members) AS is_member, join_date,
       coalesce(visit_days, 0) AS visit_days, first_date, last_date, coalesce(items, 0) AS items,
       coalesce(spent, 0)::BIGINT AS total_spent, coalesce(points, 0)::BIGINT AS points,
       coalesce(favorites, []) AS favorites
FROM presence FULL JOIN members USING (customer_id)
LEFT JOIN totals USING (customer_id) LEFT JOIN liked USING (customer_id)
WHERE customer_id IS NOT NULL
