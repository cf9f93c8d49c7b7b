WITH usable AS (
    SELECT asset_id, temperature, power_consumption AS watts, event_time < TIMESTAMP '2024-03-04' AS trains
    FROM timed_readings
    WHERE operating_mode = 'Normal' AND temperature BETWEEN -10 AND 50 AND power_consumption BETWEEN 0 AND 1000
), fitted AS (
    SELECT asset_id, count(*) AS train_count, regr_intercept(watts, temperature) AS intercept,
           regr_slope(watts, temperature) AS slope
    FROM usable WHERE trains GROUP BY ALL HAVING count(*) >= 10 AND max(temperature) - min(temperature) >= 1
)
SELECT asset_id, train_count, count(watts) AS test_count, intercept, slope, avg(watts) AS actual_watts,
       avg(intercept + slope * temperature) AS expected_watts
FROM fitted LEFT JOIN (SELECT * FROM usable WHERE NOT trains) USING (asset_id)
GROUP BY asset_id, train_count, intercept, slope
