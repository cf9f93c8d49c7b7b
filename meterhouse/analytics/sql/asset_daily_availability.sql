WITH heard AS (
    SELECT asset_id, date, hour_start, count(*) FILTER (operating_mode IN ('Fault', 'Maintenance')) > 0 AS is_down
    FROM timed_readings GROUP BY ALL
)
SELECT asset_id, date, (count(*) FILTER (NOT is_down))::INT AS up_hours, (count(*) FILTER (is_down))::INT AS down_hours,
       (24 - count(is_down))::INT AS silent_hours, up_hours / nullif(count(is_down), 0) AS availability
FROM (SELECT asset_id, DATE '2024-02-12' + unnest(range(35))::INT AS date FROM assets)
LEFT JOIN heard USING (asset_id, date)
GROUP BY asset_id, date
