WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM timed_readings
    WHERE ingestion_timestamp BETWEEN event_time - INTERVAL 5 MINUTE AND event_time + INTERVAL 2 HOUR
)
SELECT site_id, window_start, count(*) AS reading_count,
       avg(temperature) FILTER (temperature BETWEEN -10 AND 50) AS avg_temperature,
       avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS avg_humidity
FROM windowed
GROUP BY ALL
