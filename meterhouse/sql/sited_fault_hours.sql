-- The clock hours in which each asset with a site faulted.
SELECT DISTINCT site_id, asset_id, date_trunc('hour', fault_time) AS hour
FROM timed_faults JOIN assets USING (asset_id) JOIN buildings USING (building_id)
WHERE site_id IS NOT NULL
