WITH RECURSIVE daily AS (
    SELECT asset_id, date, avg(power_consumption) AS mean_watts,
           row_number() OVER (PARTITION BY asset_id ORDER BY date) AS n
    FROM timed_readings WHERE operating_mode = 'Normal' AND power_consumption > 0 AND power_consumption <= 1000
    GROUP BY asset_id, date
), walk AS (
    SELECT asset_id, 7::BIGINT AS n, avg(mean_watts) AS baseline_watts, 0::DOUBLE AS drift
    FROM daily WHERE n <= 7 GROUP BY asset_id
    UNION ALL
    SELECT d.asset_id, d.n, baseline_watts, greatest(0, if(drift > 1, 0, drift) + mean_watts / baseline_watts - 1.05)
    FROM walk w JOIN daily d ON d.asset_id = w.asset_id AND d.n = w.n + 1
)
SELECT asset_id, date, mean_watts, baseline_watts, drift, drift > 1 AS alert
FROM walk JOIN daily USING (asset_id, n)
WHERE n > 7
