WITH described AS (
    SELECT asset_id, UTC(ingestion_timestamp) AS since, asset_type, manufacturer FROM asset_metadata
    QUALIFY row_number() OVER (PARTITION BY asset_id, ingestion_timestamp ORDER BY record_id DESC) = 1
)
SELECT date, if(since IS NULL, a.asset_type, d.asset_type) AS asset_type,
       if(since IS NULL, a.manufacturer, d.manufacturer) AS manufacturer, count(*) AS reading_count,
       count(DISTINCT r.asset_id) AS asset_count, sum(kw)::DOUBLE AS total_energy
FROM timed_readings r
ASOF LEFT JOIN described d ON d.asset_id = r.asset_id AND r.event_time >= d.since
LEFT JOIN assets a ON a.asset_id = r.asset_id
GROUP BY 1, 2, 3
