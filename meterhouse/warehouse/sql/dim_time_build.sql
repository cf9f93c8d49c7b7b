WITH minutes AS (
    SELECT date_trunc('minute', event_time) AS time FROM timed_readings
    UNION SELECT hour_start FROM timed_readings
    UNION SELECT date_trunc('minute', event_time) FROM timed_deliveries WHERE event_time IS NOT NULL
)
SELECT date_diff('minute', TIMESTAMP '1970-01-01', time) AS time_id, time::DATE AS date, hour(time)::INT AS hour,
       minute(time)::INT AS minute
FROM minutes
