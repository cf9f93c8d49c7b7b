-- The events that the warehouse accepts.
SELECT * FROM unique_events
WHERE (length(event_id) > 50 OR length(event_type) > 50 OR length(severity) > 20) IS NOT TRUE
  AND (asset_id IS NULL OR asset_id IN (FROM accepted_assets))
