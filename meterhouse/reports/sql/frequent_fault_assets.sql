SELECT asset_id, count(*) FILTER (event_type = 'Fault' AND ingestion_timestamp >= TIMESTAMP '2024-02-17') AS fault_count
FROM unique_events
GROUP BY ALL
HAVING fault_count > 10
