WITH arrivals AS (
    SELECT asset_id, ingestion_timestamp AS time, count(*) AS faults
    FROM unique_events WHERE event_type = 'Fault' GROUP BY ALL
)
SELECT a.asset_id, a.time AS alert_time, sum(b.faults)::BIGINT AS fault_count
FROM arrivals a JOIN arrivals b ON a.asset_id = b.asset_id AND b.time BETWEEN a.time - INTERVAL 30 DAY AND a.time
GROUP BY a.asset_id, a.time, a.faults
HAVING sum(b.faults) > 10 AND sum(b.faults) - a.faults <= 10
