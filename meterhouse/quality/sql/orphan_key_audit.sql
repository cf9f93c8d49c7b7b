SELECT table_name, column_name, missing_value, count(*) AS row_count
FROM (
    SELECT 'buildings' AS table_name, 'site_id' AS column_name, site_id AS missing_value
    FROM buildings ANTI JOIN sites USING (site_id)
    UNION ALL SELECT 'readings', 'site_id', site_id FROM readings ANTI JOIN sites USING (site_id)
    UNION ALL SELECT 'assets', 'building_id', building_id FROM assets ANTI JOIN buildings USING (building_id)
    UNION ALL SELECT 'readings', 'building_id', building_id FROM readings ANTI JOIN buildings USING (building_id)
    UNION ALL SELECT 'readings', 'asset_id', asset_id FROM readings ANTI JOIN assets USING (asset_id)
    UNION ALL SELECT 'device_events', 'asset_id', asset_id FROM device_events ANTI JOIN assets USING (asset_id)
)
WHERE missing_value IS NOT NULL
GROUP BY ALL
