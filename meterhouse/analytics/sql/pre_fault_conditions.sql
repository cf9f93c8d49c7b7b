SELECT event_id, f.asset_id, fault_time, count(telemetry_id) AS reading_count,
       avg(vibration) FILTER (isfinite(vibration)) AS mean_vibration,
       max(temperature) FILTER (temperature BETWEEN -10 AND 50) AS max_temperature
FROM timed_faults f
LEFT JOIN timed_readings r
       ON r.asset_id = f.asset_id AND event_time >= fault_time - INTERVAL 24 HOUR AND event_time < fault_time
GROUP BY ALL
