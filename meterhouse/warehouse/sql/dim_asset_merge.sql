WITH winners AS (
    SELECT asset_id, asset_name, asset_type, manufacturer, STRICT_DATE(installation_date) AS installation_date
    FROM asset_metadata
    WHERE length(asset_id) <= 50
      AND (length(asset_name) > 100 OR length(asset_type) > 50 OR length(manufacturer) > 50) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY ingestion_timestamp DESC, record_id DESC) = 1
), merged AS (
    SELECT * FROM winners
    UNION ALL
    SELECT asset_id, asset_name, asset_type, manufacturer, installation_date
    FROM assets ANTI JOIN winners USING (asset_id)
)
SELECT m.asset_id, r.building_id, m.* EXCLUDE (asset_id),
       CASE WHEN r.asset_id IS NULL THEN 'inserted'
            WHEN m.asset_name IS DISTINCT FROM r.asset_name OR m.asset_type IS DISTINCT FROM r.asset_type
                 OR m.manufacturer IS DISTINCT FROM r.manufacturer
                 OR m.installation_date IS DISTINCT FROM r.installation_date THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM merged m LEFT JOIN assets r ON r.asset_id = m.asset_id
