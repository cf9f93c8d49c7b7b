WITH kept AS (
    SELECT * FROM timed_readings WHERE operating_mode IN ('Normal', 'Idle', 'Maintenance', 'Fault')
    QUALIFY row_number() OVER (PARTITION BY asset_id, event_time ORDER BY telemetry_id DESC) = 1
), linked AS (
    SELECT *, lead(event_time) OVER in_order AS next_time,
           if(lead(event_time) OVER in_order <= event_time + INTERVAL 6 HOUR, lead(operating_mode) OVER in_order, NULL)
               AS following
    FROM kept WINDOW in_order AS (PARTITION BY asset_id ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (following IS DISTINCT FROM operating_mode)
              OVER (PARTITION BY asset_id ORDER BY event_time DESC) AS episode
    FROM linked
)
SELECT asset_id, min(event_time) AS episode_start, max(if(following IS NULL, event_time, next_time)) AS episode_end,
       operating_mode, count(*) AS reading_count, last(following ORDER BY event_time) AS next_mode
FROM numbered
GROUP BY asset_id, episode, operating_mode
