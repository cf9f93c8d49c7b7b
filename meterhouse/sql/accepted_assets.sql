-- The assets that the warehouse accepts.
SELECT asset_id FROM assets
WHERE (length(asset_id) > 50 OR length(asset_name) > 100 OR length(asset_type) > 50
       OR length(manufacturer) > 50) IS NOT TRUE
  AND (building_id IS NULL OR building_id IN (FROM accepted_buildings))
