WITH calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS order_date
    FROM (SELECT ordered_at::DATE AS day FROM order_heads)
), days AS (
    SELECT order_date, count(order_id) AS orders
    FROM calendar LEFT JOIN order_heads ON ordered_at::DATE = order_date GROUP BY order_date
), compared AS (
    SELECT *, (SELECT median(past.orders)::BIGINT FROM days past
               WHERE days.order_date - past.order_date IN (7, 14, 21, 28, 35)
               HAVING count(*) = 5) AS usual
    FROM days
)
SELECT *, CASE WHEN orders > 1.5 * usual THEN 'high' WHEN orders < 0.5 * usual THEN 'low'
               WHEN usual IS NOT NULL THEN 'normal' END AS verdict
FROM compared
