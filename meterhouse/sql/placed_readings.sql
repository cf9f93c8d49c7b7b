-- The valid readings whose ids all resolve in the warehouse.
SELECT * FROM silver_readings
WHERE site_id IN (FROM accepted_sites) AND asset_id IN (FROM accepted_assets)
  AND (building_id IS NULL OR building_id IN (FROM accepted_buildings))
