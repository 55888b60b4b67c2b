SELECT date_trunc('month', join_date)::DATE AS join_month, count(DISTINCT customer_id) AS members,
       count(DISTINCT (customer_id, order_date)) FILTER (is_before) AS visits_before,
       count(DISTINCT (customer_id, order_date)) FILTER (is_after) AS visits_after,
       coalesce(sum(price) FILTER (is_before), 0)::BIGINT AS spent_before,
       coalesce(sum(price) FILTER (is_after), 0)::BIGINT AS spent_after
FROM (
    SELECT *, order_date - join_date BETWEEN -28 AND -1 AS is_before,
           order_date - join_date BETWEEN 0 AND 27 AS is_after
    FROM members LEFT JOIN dated_items USING (customer_id)
)
WHERE join_date IS NOT NULL
GROUP BY ALL
