WITH leaves AS (
    SELECT n.id, n.parent_id, n.site_id, count(telemetry_id) AS readings, sum(kw) AS energy
    FROM tree_nodes n LEFT JOIN silver_readings r ON r.asset_id = n.id
    WHERE label = 'Asset' GROUP BY ALL
), levels AS (
    SELECT lower(label) AS level, id AS node_id FROM tree_nodes UNION ALL SELECT 'fleet', 'all'
)
SELECT level, node_id, count(id) AS asset_count, coalesce(sum(readings), 0)::BIGINT AS reading_count,
       coalesce(sum(energy), 0)::DOUBLE AS total_energy
FROM levels LEFT JOIN leaves
  ON node_id = CASE level WHEN 'asset' THEN id WHEN 'building' THEN parent_id WHEN 'site' THEN site_id ELSE 'all' END
GROUP BY ALL
