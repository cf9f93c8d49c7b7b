WITH parsed AS (
    SELECT topic, UTC(ingestion_timestamp) AS arrival, JSON_OBJECT_OF(payload) AS j
    FROM (
        SELECT 'telemetry_messages' AS topic, * FROM telemetry_messages
        UNION ALL SELECT 'event_messages', * FROM event_messages
        UNION ALL SELECT 'metadata_messages', * FROM metadata_messages
    )
), fields AS (
    SELECT topic, arrival, field_name,
           CASE json_type(j, '/' || field_name)
                WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
    FROM (SELECT *, unnest(json_keys(j)) AS field_name FROM parsed)
    UNION ALL
    SELECT topic, arrival, NULL, 'undecodable' FROM parsed WHERE j IS NULL
)
SELECT topic, field_name, json_type, count(*) AS message_count, min(arrival) AS first_seen, max(arrival) AS last_seen
FROM fields
GROUP BY ALL
