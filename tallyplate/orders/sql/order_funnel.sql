SELECT ordered_at::DATE AS order_date, count(*) AS placed, count(delivered) AS dispatched,
       count(*) FILTER (delivered) AS delivered,
       count(*) FILTER (pickup_at <= ordered_at + INTERVAL 45 MINUTES) AS picked_up_in_time
FROM order_heads LEFT JOIN dispatches USING (order_id)
GROUP BY ALL
