WITH rounded AS (
    SELECT * REPLACE (ROUNDED(temperature) AS temperature, ROUNDED(humidity) AS humidity, ROUNDED(pressure) AS pressure,
                      ROUNDED(vibration) AS vibration, ROUNDED(power_consumption) AS power_consumption)
    FROM silver_readings
), judged AS (
    SELECT *, CASE WHEN site_id NOT IN (SELECT site_id FROM sites) THEN 'unknown_site'
                   WHEN building_id IS NOT NULL AND building_id NOT IN (SELECT building_id FROM buildings)
                        THEN 'unknown_building'
                   WHEN asset_id NOT IN (SELECT asset_id FROM assets) THEN 'unknown_asset'
                   WHEN length(operating_mode) > 20 THEN 'too_long'
                   WHEN abs(temperature) >= 1000 OR abs(humidity) >= 1000 OR abs(vibration) >= 1000
                        OR abs(pressure) >= 10000 OR abs(power_consumption) >= 100000000 THEN 'overflow'
              END AS reject_reason
    FROM rounded
)
SELECT telemetry_id, reject_reason, date_trunc('minute', event_time) AS event_minute, site_id, building_id, asset_id,
       CASE WHEN reject_reason IS NULL
            THEN COLUMNS('^(temperature|humidity|pressure|vibration|power_consumption)$')::DOUBLE END AS '\1',
       operating_mode, ingestion_timestamp
FROM judged
