-- The buildings that the warehouse accepts.
SELECT building_id FROM buildings
WHERE (length(building_id) > 50 OR length(building_name) > 100) IS NOT TRUE
  AND (site_id IS NULL OR site_id IN (FROM accepted_sites))
