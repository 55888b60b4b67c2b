WITH joined AS (
    SELECT *, date_trunc('month', join_date)::DATE AS join_month FROM members
), followed AS (
    SELECT *, unnest(generate_series(
        0, date_diff('month', join_month, (SELECT max(order_date) FROM purchases))
    )) AS months_since
    FROM joined
), seen AS (
    SELECT DISTINCT customer_id, date_diff('month', join_month, order_date) AS months_since,
           true AS came
    FROM purchases JOIN joined USING (customer_id) WHERE order_date >= join_date
)
SELECT join_month, months_since, count(*) AS cohort_size, count(came) AS active,
       count(came) / count(*) AS retention
FROM followed LEFT JOIN seen USING (customer_id, months_since)
GROUP BY ALL
