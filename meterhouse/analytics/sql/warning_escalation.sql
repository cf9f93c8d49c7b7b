WITH leads AS (
    SELECT n.event_id, event_type, severity, message,
           min(date_diff('microsecond', event_time, fault_time)) / 1e6 AS seconds
    FROM unique_events n
    LEFT JOIN timed_faults f
           ON f.asset_id = n.asset_id AND fault_time > event_time AND fault_time <= event_time + INTERVAL 24 HOUR
    WHERE event_type IN ('Warning', 'Alarm') AND n.asset_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT event_type, severity, message, count(*) AS notices, count(seconds) AS escalated,
       count(seconds) / count(*) AS escalation_rate, avg(seconds) AS mean_lead_seconds
FROM leads
GROUP BY ALL
