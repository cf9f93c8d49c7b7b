WITH decoded AS (
    SELECT *, j->>'asset_id' AS asset_id, j->>'installation_date' AS installed
    FROM (SELECT *, JSON_OBJECT_OF(payload) AS j FROM metadata_messages)
)
SELECT asset_id, message_id, j->>'asset_name' AS asset_name, j->>'asset_type' AS asset_type,
       j->>'manufacturer' AS manufacturer, STRICT_DATE(installed) AS installation_date, j->>'site_id' AS site_id,
       UTC(ingestion_timestamp) AS ingestion_timestamp
FROM decoded
WHERE asset_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY ingestion_timestamp DESC, message_id DESC) = 1
