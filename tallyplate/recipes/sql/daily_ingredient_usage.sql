SELECT *, sum(portions) OVER (
    PARTITION BY topping_name ORDER BY order_date RANGE INTERVAL 6 DAYS PRECEDING
)::BIGINT AS portions_7d
FROM (
    SELECT order_time::DATE AS order_date, topping_name, count(*) AS portions
    FROM line_portions JOIN lines USING (rn)
    WHERE delivered AND order_time IS NOT NULL
    GROUP BY ALL
)
