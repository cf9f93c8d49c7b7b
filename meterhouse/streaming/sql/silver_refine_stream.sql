SELECT telemetry_id, site_id, building_id, asset_id, sensor_id, operating_mode, ingestion_timestamp, event_time,
       strftime(event_time, '%Y-%m-%d') AS date, strftime(event_time, '%H') AS hour,
       ROUNDED(temperature)::DOUBLE AS temperature_c, ROUNDED(humidity)::DOUBLE AS humidity_pct,
       ROUNDED(pressure)::DOUBLE AS pressure_hpa, ROUNDED(vibration)::DOUBLE AS vibration_mm,
       kw::DOUBLE AS power_kw
FROM silver_readings
