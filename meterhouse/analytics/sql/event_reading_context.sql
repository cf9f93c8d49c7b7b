SELECT event_id, e.asset_id, e.event_time, telemetry_id, r.event_time AS reading_time, site_id, building_id,
       if(isfinite(temperature), temperature, NULL) AS temperature,
       if(isfinite(vibration), vibration, NULL) AS vibration, operating_mode
FROM unique_events e
LEFT JOIN timed_readings r
       ON r.asset_id = e.asset_id AND r.event_time BETWEEN e.event_time - INTERVAL 6 HOUR AND e.event_time
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY r.event_time DESC, telemetry_id DESC) = 1
