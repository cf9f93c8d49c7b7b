SELECT asset_id, asset_type, telemetry_id, event_time, site_id, operating_mode,
       CASE WHEN isfinite(power_consumption) THEN power_consumption END AS power_consumption,
       count(*) OVER (PARTITION BY asset_id) AS reading_count,
       max(event_time) FILTER (operating_mode = 'Fault') OVER (PARTITION BY asset_id) AS last_fault_time
FROM timed_readings LEFT JOIN assets USING (asset_id)
WHERE event_time <= ingestion_timestamp + INTERVAL 5 MINUTE
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY event_time DESC, telemetry_id DESC) = 1
