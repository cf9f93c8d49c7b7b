WITH classed AS (
    SELECT UTC(ingestion_timestamp)::DATE AS arrival_date, site_id, KILOWATTS(power_consumption) AS kw,
           CASE WHEN timestamp_text IS NULL OR site_id IS NULL OR asset_id IS NULL THEN 'invalid'
                WHEN site_id NOT IN (SELECT site_id FROM sites) OR asset_id NOT IN (SELECT asset_id FROM assets)
                     OR building_id IS NOT NULL AND building_id NOT IN (SELECT building_id FROM buildings) THEN 'orphan'
                WHEN EVENT_TIME(timestamp_text) IS NULL THEN 'undated'
                ELSE 'reportable' END AS fate
    FROM readings
)
SELECT arrival_date, site_id, count(*) AS bronze_rows, count(*) FILTER (fate = 'invalid') AS invalid_rows,
       count(*) FILTER (fate = 'orphan') AS orphan_rows, count(*) FILTER (fate = 'undated') AS undated_rows,
       count(*) FILTER (fate = 'reportable') AS reportable_rows,
       coalesce(sum(kw) FILTER (fate = 'reportable'), 0)::DOUBLE AS reportable_energy,
       coalesce(sum(kw) FILTER (fate != 'reportable'), 0)::DOUBLE AS lost_energy
FROM classed
GROUP BY ALL
