SELECT m.site_id,
       (row_number() OVER (PARTITION BY m.site_id ORDER BY ingestion_timestamp DESC, telemetry_id DESC))::INT
           AS position,
       telemetry_id, asset_id, ROUNDED(temperature)::DOUBLE AS temperature, ROUNDED(humidity)::DOUBLE AS humidity,
       ROUNDED(power_consumption)::DOUBLE AS power_consumption
FROM (SELECT DISTINCT site_id, asset_id FROM silver_readings) m JOIN silver_readings USING (asset_id)
QUALIFY position <= 10
