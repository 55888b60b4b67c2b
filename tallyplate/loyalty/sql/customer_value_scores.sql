SELECT *,
       1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY visit_days) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS spend_score
FROM (
    SELECT customer_id, max(order_date) AS last_date, count(DISTINCT order_date) AS visit_days,
           sum(coalesce(price, 0))::BIGINT AS total_spent
    FROM dated_items GROUP BY ALL
)
