-- The nodes of the hierarchy with their parent and site.
SELECT 'Site' AS label, site_id AS id, NULL::VARCHAR AS type, NULL::VARCHAR AS parent_id, site_id FROM sites
UNION ALL
SELECT 'Building', building_id, NULL, site_id, site_id FROM buildings JOIN sites USING (site_id)
UNION ALL
SELECT 'Asset', asset_id, asset_type, building_id, site_id
FROM assets JOIN buildings USING (building_id) JOIN sites USING (site_id)
