WITH winners AS (
    SELECT site_id, site_name, region_name FROM site_updates
    WHERE length(site_id) <= 50 AND (length(site_name) > 100 OR length(region_name) > 50) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
), merged AS (
    SELECT * FROM winners
    UNION ALL SELECT site_id, site_name, region_name FROM sites ANTI JOIN winners USING (site_id)
)
SELECT m.*, coalesce(UTC(r.created_at), TIMESTAMP '2024-03-18') AS created_at,
       CASE WHEN r.site_id IS NULL THEN 'inserted'
            WHEN m.site_name IS DISTINCT FROM r.site_name OR m.region_name IS DISTINCT FROM r.region_name THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM merged m LEFT JOIN sites r ON r.site_id = m.site_id
