SELECT max(minutes) - min(minutes) AS range_minutes FROM dispatches
