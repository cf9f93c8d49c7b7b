WITH effective AS (
    SELECT *, UTC(ingestion_timestamp) AS valid_from,
           [asset_name, asset_type, manufacturer, installation_date, site_id] AS description
    FROM asset_metadata WHERE asset_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asset_id, ingestion_timestamp ORDER BY record_id DESC) = 1
), changes AS (
    SELECT * FROM effective
    QUALIFY description IS DISTINCT FROM lag(description) OVER (PARTITION BY asset_id ORDER BY valid_from)
)
SELECT asset_id, (row_number() OVER in_order)::INT AS version, asset_name, asset_type, manufacturer, installation_date,
       site_id, valid_from, lead(valid_from) OVER in_order AS valid_to,
       lead(valid_from) OVER in_order IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY asset_id ORDER BY valid_from)
