-- The valid telemetry messages with their event time and exact kW.
SELECT * REPLACE (UTC(ingestion_timestamp) AS ingestion_timestamp),
       EVENT_TIME(timestamp_text) AS event_time, KILOWATTS(power_consumption) AS kw
FROM decoded_telemetry
WHERE timestamp_text IS NOT NULL AND site_id IS NOT NULL AND asset_id IS NOT NULL
