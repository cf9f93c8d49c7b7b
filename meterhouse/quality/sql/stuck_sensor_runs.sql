WITH kept AS (
    SELECT * FROM timed_readings WHERE isfinite(temperature)
    QUALIFY row_number() OVER (PARTITION BY asset_id, sensor_id, event_time ORDER BY telemetry_id DESC) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY asset_id, sensor_id ORDER BY event_time)
              - row_number() OVER (PARTITION BY asset_id, sensor_id, temperature ORDER BY event_time) AS island
    FROM kept
)
SELECT asset_id, sensor_id, min(event_time) AS run_start, max(event_time) AS run_end, temperature,
       count(*) AS reading_count
FROM islands
GROUP BY asset_id, sensor_id, temperature, island
HAVING count(*) >= 6
