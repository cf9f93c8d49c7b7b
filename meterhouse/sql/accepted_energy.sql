-- The asset-hours that the warehouse accepts.
SELECT date_trunc('hour', event_time) AS hour, site_id, building_id, asset_id, sum(kw) AS energy
FROM placed_readings
GROUP BY ALL
HAVING (abs(sum(kw)) >= 100000000) IS NOT TRUE
