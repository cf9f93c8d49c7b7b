SELECT site_id, asset_id, asset_name, asset_type, building_id
FROM assets JOIN buildings USING (building_id)
WHERE site_id IS NOT NULL
