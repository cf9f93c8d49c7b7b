WITH means AS (
    SELECT asset_id, asset_type, avg(power_consumption) AS mean_watts
    FROM silver_readings JOIN assets USING (asset_id)
    WHERE operating_mode = 'Normal' AND power_consumption BETWEEN 0 AND 1000 AND asset_type IS NOT NULL
    GROUP BY ALL
)
SELECT *, count(*) OVER peers AS peer_count, median(mean_watts) OVER peers AS peer_median_watts,
       mean_watts / nullif(median(mean_watts) OVER peers, 0) AS ratio
FROM means
WINDOW peers AS (PARTITION BY asset_type)
