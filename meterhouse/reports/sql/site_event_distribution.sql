SELECT site_id, event_type, severity, count(*) AS event_count
FROM (SELECT DISTINCT site_id, asset_id FROM silver_readings) JOIN unique_events USING (asset_id)
GROUP BY ALL
