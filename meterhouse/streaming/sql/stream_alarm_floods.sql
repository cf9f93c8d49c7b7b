WITH marked AS (
    SELECT *,
           event_time > lag(event_time) OVER (PARTITION BY asset_id ORDER BY event_time) + INTERVAL 10 MINUTE AS opens
    FROM unique_events WHERE asset_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY asset_id ORDER BY event_time) AS burst FROM marked
)
SELECT asset_id, min(event_time) AS flood_start, max(event_time) AS flood_end, count(*) AS event_count,
       count(*) FILTER (event_type = 'Fault') AS fault_count, count(*) FILTER (severity = 'High') AS high_count
FROM numbered
GROUP BY asset_id, burst
HAVING count(*) >= 5
