WITH findings AS (
    SELECT 'readings' AS table_name, unnest([
        if(length(site_id) > 50, 'site_id too_long', NULL),
        if(length(building_id) > 50, 'building_id too_long', NULL),
        if(length(asset_id) > 50, 'asset_id too_long', NULL),
        if(length(operating_mode) > 20, 'operating_mode too_long', NULL),
        if(abs(ROUNDED(temperature)) >= 1000, 'temperature overflow', NULL),
        if(abs(ROUNDED(humidity)) >= 1000, 'humidity overflow', NULL),
        if(abs(ROUNDED(pressure)) >= 10000, 'pressure overflow', NULL),
        if(abs(ROUNDED(vibration)) >= 1000, 'vibration overflow', NULL),
        if(abs(ROUNDED(power_consumption)) >= 100000000, 'power_consumption overflow', NULL)]) AS finding
    FROM readings
    UNION ALL
    SELECT 'device_events', unnest([
        if(event_id IS NULL, 'event_id missing', NULL),
        if(length(event_id) > 50, 'event_id too_long', NULL),
        if(length(asset_id) > 50, 'asset_id too_long', NULL),
        if(length(event_type) > 50, 'event_type too_long', NULL),
        if(length(severity) > 20, 'severity too_long', NULL)])
    FROM device_events
    UNION ALL
    SELECT 'asset_metadata', unnest([
        if(asset_id IS NULL, 'asset_id missing', NULL),
        if(length(asset_id) > 50, 'asset_id too_long', NULL),
        if(length(site_id) > 50, 'site_id too_long', NULL),
        if(length(asset_name) > 100, 'asset_name too_long', NULL),
        if(length(asset_type) > 50, 'asset_type too_long', NULL),
        if(length(manufacturer) > 50, 'manufacturer too_long', NULL)])
    FROM asset_metadata
)
SELECT table_name, split_part(finding, ' ', 1) AS column_name, split_part(finding, ' ', 2) AS violation,
       count(*) AS row_count
FROM findings
WHERE finding IS NOT NULL
GROUP BY ALL
