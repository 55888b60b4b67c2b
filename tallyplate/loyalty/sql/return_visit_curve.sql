WITH gaps AS (
    SELECT coalesce(order_date >= join_date, false) AS is_member,
           lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) - order_date AS gap,
           (SELECT max(order_date) FROM purchases) - order_date AS observed
    FROM (SELECT DISTINCT customer_id, order_date FROM purchases)
    LEFT JOIN members USING (customer_id)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), steps AS (
    SELECT is_member, days, count(*) AS waiting, count(*) FILTER (gap = days) AS returns
    FROM (SELECT DISTINCT is_member, gap AS days FROM gaps) JOIN gaps USING (is_member)
    WHERE coalesce(gap, observed) >= days
    GROUP BY ALL
)
SELECT *, 1 - product(1 - returns / waiting) OVER (PARTITION BY is_member ORDER BY days)
              AS returned_share
FROM steps
