WITH observed AS (
    SELECT asset_id, hour_start AS hour, avg(power_consumption) AS mean_watts, count(*) AS reading_count
    FROM timed_readings WHERE power_consumption BETWEEN 0 AND 1000 GROUP BY ALL
), gaps AS (
    SELECT *, date_diff('hour', hour, lead(hour) OVER in_order) AS hours, lead(mean_watts) OVER in_order AS next_watts
    FROM observed WINDOW in_order AS (PARTITION BY asset_id ORDER BY hour)
)
SELECT *, false AS filled FROM observed
UNION ALL
SELECT asset_id, hour + to_hours(step), (mean_watts * (hours - step) + next_watts * step) / hours, 0, true
FROM (SELECT *, unnest(range(1, hours)) AS step FROM gaps WHERE hours <= 7)
