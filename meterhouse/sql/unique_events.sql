-- The first delivery under each event id.
SELECT * FROM timed_deliveries
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_timestamp, record_id) = 1
