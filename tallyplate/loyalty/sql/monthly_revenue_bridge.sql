WITH spend AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month,
           sum(coalesce(price, 0)) AS spent, min(month) OVER (PARTITION BY customer_id) AS debut
    FROM items WHERE order_date IS NOT NULL GROUP BY customer_id, month
)
SELECT coalesce(now.month, (past.month + INTERVAL 1 MONTH)::DATE) AS month_start,
       CASE WHEN now.month IS NULL THEN 'lost' WHEN now.month = now.debut THEN 'new'
            WHEN past.month IS NULL THEN 'returned' WHEN now.spent > past.spent THEN 'grew'
            WHEN now.spent < past.spent THEN 'shrank' ELSE 'steady' END AS movement,
       count(*) AS customers, coalesce(sum(now.spent), 0)::BIGINT AS revenue,
       coalesce(sum(past.spent), 0)::BIGINT AS previous_revenue
FROM spend now FULL JOIN spend past
    ON now.customer_id IS NOT DISTINCT FROM past.customer_id
    AND now.month = past.month + INTERVAL 1 MONTH
WHERE month_start <= (SELECT max(month) FROM spend)
GROUP BY month_start, movement
