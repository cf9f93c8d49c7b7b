WITH decoded AS (
    SELECT *, j->>'event_id' AS event_id, j->>'timestamp' AS timestamp_text
    FROM (SELECT *, JSON_OBJECT_OF(payload) AS j FROM event_messages)
)
SELECT event_id, message_id, EVENT_TIME(timestamp_text) AS event_time, j->>'asset_id' AS asset_id,
       j->>'event_type' AS event_type, j->>'severity' AS severity, j->>'message' AS message,
       UTC(ingestion_timestamp) AS ingestion_timestamp
FROM decoded
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_timestamp, message_id) = 1
