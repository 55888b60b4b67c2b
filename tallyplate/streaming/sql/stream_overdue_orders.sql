SELECT order_id, ordered_at, runner_id,
       CASE WHEN delivered IS NULL THEN 'no_report'
            WHEN NOT delivered THEN 'failed'
            WHEN pickup_at IS NOT NULL THEN 'late'
            ELSE 'unreadable' END AS reason
FROM order_heads LEFT JOIN dispatches USING (order_id)
WHERE ordered_at IS NOT NULL AND (pickup_at <= ordered_at + INTERVAL 45 MINUTES) IS NOT true
