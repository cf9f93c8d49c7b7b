SELECT date, asset_id, count(*) AS estimated_readings, (sum(count(*)) OVER (PARTITION BY date))::BIGINT AS day_total
FROM (SELECT UTC(ingestion_timestamp)::DATE AS date, asset_id FROM readings WHERE asset_id IS NOT NULL)
GROUP BY date, asset_id
QUALIFY 100 * estimated_readings >= day_total
