SELECT asset_id, telemetry_id, ROUNDED(temperature)::DOUBLE AS temperature, ROUNDED(humidity)::DOUBLE AS humidity,
       ROUNDED(vibration)::DOUBLE AS vibration, ROUNDED(power_consumption)::DOUBLE AS power_consumption,
       operating_mode, ingestion_timestamp
FROM silver_readings
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY ingestion_timestamp DESC, telemetry_id DESC) = 1
