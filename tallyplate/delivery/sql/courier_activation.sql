SELECT registration_date - ((isodow(registration_date) + 2) % 7)::INT AS week_start,
       count(*) AS signups, count(delay) AS activated,
       count(*) FILTER (delay <= 6) AS activated_first_week, median(delay) AS median_days
FROM (
    SELECT registration_date, (
        SELECT min(pickup_at)::DATE FROM dispatches
        WHERE dispatches.runner_id = runners.runner_id AND pickup_at >= registration_date
    ) - registration_date AS delay
    FROM runners WHERE registration_date IS NOT NULL
)
GROUP BY ALL
