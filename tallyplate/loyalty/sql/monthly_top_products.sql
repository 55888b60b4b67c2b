SELECT *, rank() OVER (PARTITION BY month_start ORDER BY revenue DESC) AS place,
       revenue / nullif(sum(revenue) OVER (PARTITION BY month_start), 0) AS revenue_share
FROM (
    SELECT date_trunc('month', order_date)::DATE AS month_start, product_id, product_name,
           count(*) AS items, sum(coalesce(price, 0))::BIGINT AS revenue
    FROM items WHERE order_date IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 3
