SELECT record_id,
       CASE WHEN event_id IS NULL THEN 'missing_id'
            WHEN record_id NOT IN (SELECT record_id FROM unique_events) THEN 'duplicate'
            WHEN asset_id IS NOT NULL AND asset_id NOT IN (SELECT asset_id FROM assets) THEN 'unknown_asset'
            WHEN length(event_id) > 50 OR length(event_type) > 50 OR length(severity) > 20 THEN 'too_long'
            ELSE 'loaded' END AS status,
       event_id, date_trunc('minute', event_time) AS event_minute, asset_id, event_type, severity, message,
       ingestion_timestamp
FROM (SELECT DISTINCT * FROM timed_deliveries)
