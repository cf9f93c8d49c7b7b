-- The faults with an asset and a readable time.
SELECT event_id, asset_id, event_time AS fault_time
FROM unique_events
WHERE event_type = 'Fault' AND asset_id IS NOT NULL AND event_time IS NOT NULL
