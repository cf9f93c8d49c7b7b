-- The sites that the warehouse accepts.
SELECT site_id FROM sites
WHERE (length(site_id) > 50 OR length(site_name) > 100 OR length(region_name) > 50) IS NOT TRUE
