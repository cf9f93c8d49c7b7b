WITH described AS (
    SELECT j->>'asset_id' AS asset_id, j->>'asset_name' AS asset_name, j->>'asset_type' AS asset_type,
           j->>'manufacturer' AS manufacturer, ingestion_timestamp, message_id
    FROM (SELECT *, JSON_OBJECT_OF(payload) AS j FROM metadata_messages)
), winners AS (
    SELECT * FROM described
    WHERE length(asset_id) <= 50
      AND (length(asset_name) > 100 OR length(asset_type) > 50 OR length(manufacturer) > 50) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY ingestion_timestamp DESC, message_id DESC) = 1
), final_assets AS (
    SELECT w.asset_id, building_id, w.asset_name, w.asset_type FROM winners w LEFT JOIN assets USING (asset_id)
    WHERE building_id IS NULL OR building_id IN (FROM accepted_buildings)
    UNION ALL
    SELECT asset_id, building_id, asset_name, asset_type FROM assets ANTI JOIN winners USING (asset_id)
    WHERE asset_id IN (FROM accepted_assets)
), placed AS (
    SELECT * FROM (SELECT *, true AS is_history FROM silver_readings UNION ALL BY NAME FROM silver_messages)
    WHERE site_id IN (FROM accepted_sites) AND (building_id IS NULL OR building_id IN (FROM accepted_buildings))
), telemetry AS (
    SELECT asset_id, count(*) AS telemetry_rows,
           count(*) FILTER (is_history AND asset_id NOT IN (FROM accepted_assets)) AS readmitted_rows
    FROM placed
    WHERE (length(operating_mode) > 20 OR abs(ROUNDED(temperature)) >= 1000 OR abs(ROUNDED(humidity)) >= 1000
           OR abs(ROUNDED(vibration)) >= 1000 OR abs(ROUNDED(pressure)) >= 10000
           OR abs(ROUNDED(power_consumption)) >= 100000000) IS NOT TRUE
    GROUP BY ALL
), energy AS (
    SELECT asset_id, count(*) AS energy_rows, sum(total)::DOUBLE AS total_energy
    FROM (SELECT date_trunc('hour', event_time), site_id, building_id, asset_id, sum(kw) AS total
          FROM placed GROUP BY ALL)
    WHERE (abs(total) >= 100000000) IS NOT TRUE
    GROUP BY ALL
), deliveries AS (
    SELECT event_id, asset_id, event_type, severity, ingestion_timestamp, record_id, 0 AS feed FROM device_events
    UNION ALL
    SELECT j->>'event_id', j->>'asset_id', j->>'event_type', j->>'severity', ingestion_timestamp, message_id, 1
    FROM (SELECT *, JSON_OBJECT_OF(payload) AS j FROM event_messages)
), events AS (
    SELECT asset_id, count(*) AS event_rows
    FROM (FROM deliveries
          QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_timestamp, record_id, feed) = 1)
    WHERE length(event_id) <= 50 AND (length(event_type) > 50 OR length(severity) > 20) IS NOT TRUE
    GROUP BY ALL
)
SELECT final_assets.*, coalesce(telemetry_rows, 0) AS telemetry_rows, coalesce(energy_rows, 0) AS energy_rows,
       coalesce(event_rows, 0) AS event_rows, coalesce(readmitted_rows, 0) AS readmitted_rows, total_energy
FROM final_assets
LEFT JOIN telemetry USING (asset_id) LEFT JOIN energy USING (asset_id) LEFT JOIN events USING (asset_id)
