WITH by_asset AS (
    SELECT site_id, date, hour(event_time)::INT AS hour, asset_id, max(kw) AS kw
    FROM timed_readings WHERE power_consumption BETWEEN 0 AND 1000 GROUP BY ALL
), by_hour AS (
    SELECT site_id, date, hour, sum(kw) AS demand, first(asset_id ORDER BY kw DESC, asset_id) AS top_asset_id
    FROM by_asset GROUP BY ALL
)
SELECT site_id, date, hour AS peak_hour, demand::DOUBLE AS peak_kw, top_asset_id,
       avg(demand) OVER (PARTITION BY site_id, date) / nullif(demand::DOUBLE, 0) AS load_factor
FROM by_hour
QUALIFY row_number() OVER (PARTITION BY site_id, date ORDER BY demand DESC, hour) = 1
