SELECT order_id, items
FROM order_heads JOIN dispatches USING (order_id)
WHERE delivered
ORDER BY items DESC, order_id
LIMIT 1
