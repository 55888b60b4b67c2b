SELECT topping_name, count(*) AS times
FROM named_requests
WHERE change = 'exclusion'
GROUP BY ALL
ORDER BY times DESC, topping_name
LIMIT 1
