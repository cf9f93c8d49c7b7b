WITH winners AS (
    SELECT building_id, site_id, building_name, floors FROM building_updates
    WHERE length(building_id) <= 50 AND (length(building_name) > 100) IS NOT TRUE
      AND (site_id IS NULL OR site_id IN (SELECT site_id FROM sites))
    QUALIFY row_number() OVER (PARTITION BY building_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
), merged AS (
    SELECT * FROM winners
    UNION ALL SELECT building_id, site_id, building_name, floors FROM buildings ANTI JOIN winners USING (building_id)
)
SELECT m.*, coalesce(UTC(r.created_at), TIMESTAMP '2024-03-18') AS created_at,
       CASE WHEN r.building_id IS NULL THEN 'inserted'
            WHEN m.site_id IS DISTINCT FROM r.site_id OR m.building_name IS DISTINCT FROM r.building_name
                 OR m.floors IS DISTINCT FROM r.floors THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM merged m LEFT JOIN buildings r ON r.building_id = m.building_id
