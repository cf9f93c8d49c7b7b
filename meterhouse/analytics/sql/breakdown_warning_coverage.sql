WITH announced AS (
    SELECT c.asset_id, failed_at, cause, component,
           min(event_time) FILTER (event_type IN ('Warning', 'Alarm') AND event_time < failed_at) AS warned_at,
           min(event_time) FILTER (event_type = 'Fault' AND event_time >= failed_at - INTERVAL 1 HOUR) AS reported_at
    FROM logged_callouts c
    LEFT JOIN unique_events e
           ON e.asset_id = c.asset_id AND event_time BETWEEN failed_at - INTERVAL 1 DAY AND failed_at + INTERVAL 1 HOUR
    WHERE cause <> 'NothingFound'
    GROUP BY ALL
)
SELECT cause, component, count(*) AS breakdowns, count(warned_at) AS warned, count(reported_at) AS reported,
       count(*) FILTER (warned_at IS NULL AND reported_at IS NULL) AS unannounced,
       avg(date_diff('microsecond', warned_at, failed_at) / 3.6e9) AS mean_lead_hours
FROM announced
GROUP BY ALL
