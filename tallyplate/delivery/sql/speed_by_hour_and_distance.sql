SELECT hour(pickup_at) AS pickup_hour,
       coalesce((SELECT max(2 ^ n) FROM range(64) doublings(n) WHERE 2 ^ n <= km), 0) AS from_km,
       count(*) AS trips, geomean(km_per_minute) AS km_per_minute
FROM (SELECT *, km / minutes AS km_per_minute FROM dispatches WHERE km > 0 AND minutes > 0)
WHERE pickup_at IS NOT NULL
GROUP BY 1, 2
