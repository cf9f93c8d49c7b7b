SELECT first(telemetry_id ORDER BY ingestion_timestamp, telemetry_id) AS telemetry_id, asset_id, sensor_id, event_time,
       min(ingestion_timestamp) AS ingestion_timestamp, count(*) AS copies,
       count(DISTINCT (temperature, humidity, pressure, vibration, power_consumption, operating_mode)) > 1
           AS conflicting
FROM timed_readings
GROUP BY asset_id, sensor_id, event_time
