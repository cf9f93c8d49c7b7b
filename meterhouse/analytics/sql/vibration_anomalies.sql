WITH running AS (SELECT * FROM timed_readings WHERE operating_mode = 'Normal' AND isfinite(vibration)),
baselines AS (
    SELECT d.asset_id, d.date, avg(vibration) AS baseline_mean, stddev_samp(vibration) AS baseline_stddev
    FROM (SELECT DISTINCT asset_id, date FROM running) d
    JOIN running r ON r.asset_id = d.asset_id AND r.date BETWEEN d.date - 7 AND d.date - 1
    GROUP BY ALL HAVING count(*) >= 12 AND min(vibration) < max(vibration)
)
SELECT telemetry_id, asset_id, event_time, vibration, baseline_mean, baseline_stddev,
       (vibration - baseline_mean) / baseline_stddev AS z_score
FROM running JOIN baselines USING (asset_id, date)
WHERE z_score > 3
