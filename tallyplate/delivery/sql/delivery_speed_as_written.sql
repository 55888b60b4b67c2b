SELECT runner_id, order_id,
       try_cast(array_to_string(regexp_extract_all(distance, '[0-9]'), '') AS DOUBLE)
       / nullif(try_cast(array_to_string(regexp_extract_all(duration, '[0-9]'), '') AS DOUBLE), 0)
           AS km_per_minute
FROM dispatches
WHERE delivered
