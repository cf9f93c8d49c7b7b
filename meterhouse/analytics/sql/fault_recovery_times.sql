SELECT event_id, f.asset_id, fault_time, min(event_time) AS recovered_at,
       date_diff('microsecond', fault_time, min(event_time)) / 1e6 AS recovery_seconds
FROM timed_faults f
LEFT JOIN (SELECT * FROM timed_readings WHERE operating_mode = 'Normal') r
       ON r.asset_id = f.asset_id AND event_time > fault_time AND event_time <= fault_time + INTERVAL 7 DAY
GROUP BY event_id, f.asset_id, fault_time
