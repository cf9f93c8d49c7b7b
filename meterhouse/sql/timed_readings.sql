-- The valid readings with a readable event time.
SELECT *, event_time::DATE AS date, date_trunc('hour', event_time) AS hour_start
FROM silver_readings
WHERE event_time IS NOT NULL
