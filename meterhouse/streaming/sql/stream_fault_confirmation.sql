SELECT f.event_id, f.asset_id, f.fault_time, count(r.event_time) AS confirming_readings,
       min(r.event_time) AS first_confirmed_at
FROM timed_faults f
LEFT JOIN (SELECT * FROM timed_readings WHERE operating_mode = 'Fault') r
       ON r.asset_id = f.asset_id
      AND r.event_time BETWEEN f.fault_time - INTERVAL 15 MINUTE AND f.fault_time + INTERVAL 60 MINUTE
GROUP BY ALL
