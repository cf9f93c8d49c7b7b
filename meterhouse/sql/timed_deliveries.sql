-- Every delivered event with its event time, which is null if unreadable.
SELECT * REPLACE (UTC(ingestion_timestamp) AS ingestion_timestamp), EVENT_TIME(timestamp_text) AS event_time
FROM device_events
