WITH contact AS (
    SELECT asset_id, max(ingestion_timestamp) AS last_seen, sum(kw)::DOUBLE AS total_energy,
           last(operating_mode ORDER BY ingestion_timestamp, telemetry_id) AS last_mode
    FROM silver_readings GROUP BY ALL
), recent AS (
    SELECT asset_id, count(*) AS faults
    FROM unique_events WHERE event_type = 'Fault' AND ingestion_timestamp >= TIMESTAMP '2024-02-17' GROUP BY ALL
)
SELECT asset_id, building_id, site_id, region_name, last_seen, last_mode,
       coalesce(last_seen < TIMESTAMP '2024-03-17', true) AS is_silent, total_energy,
       coalesce(faults, 0) AS fault_count, coalesce(faults, 0) > 10 AS faults_often
FROM assets
LEFT JOIN buildings USING (building_id) LEFT JOIN sites USING (site_id)
LEFT JOIN contact USING (asset_id) LEFT JOIN recent USING (asset_id)
