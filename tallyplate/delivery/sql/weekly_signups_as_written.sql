SELECT registration_date + (5 - isodow(registration_date))::INT AS week_start, count(*) AS signups
FROM runners
GROUP BY ALL
