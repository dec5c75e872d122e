SELECT * EXCLUDE (recorded_at), min(recorded_at) AS first_recorded_at
FROM calls
WHERE call_date IS NOT NULL
GROUP BY ALL
