WITH held AS (
    SELECT asset_id, date, power_consumption AS watts, event_time AS since,
           lead(event_time) OVER (PARTITION BY asset_id ORDER BY event_time, telemetry_id) AS until
    FROM timed_readings WHERE power_consumption BETWEEN 0 AND 1000
), pieces AS (
    SELECT *, date_diff('microsecond', greatest(since, day::TIMESTAMP), least(until, day + INTERVAL 1 DAY)) AS micros
    FROM (SELECT *, unnest([date, date + 1]) AS day FROM held WHERE until <= since + INTERVAL 6 HOUR)
)
SELECT asset_id, day AS date, sum(micros) / 1e6 AS covered_seconds, sum(watts * micros) / 3.6e12 AS energy_kwh
FROM pieces
WHERE micros > 0
GROUP BY asset_id, day
