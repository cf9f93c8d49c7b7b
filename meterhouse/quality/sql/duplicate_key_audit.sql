SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT record) AS record_count
FROM (
    SELECT 'device_events' AS table_name, event_id AS key_value, record_id AS record FROM device_events
    UNION ALL SELECT 'asset_metadata', asset_id, record_id FROM asset_metadata
    UNION ALL SELECT 'site_updates', site_id, update_id FROM site_updates
    UNION ALL SELECT 'building_updates', building_id, update_id FROM building_updates
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
