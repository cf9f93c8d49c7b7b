SELECT label AS ancestor_label, id AS ancestor_id, label AS descendant_label, id AS descendant_id,
       0 AS depth, id AS path
FROM tree_nodes
UNION ALL
SELECT if(label = 'Asset', 'Building', 'Site'), parent_id, label, id, 1, parent_id || '/' || id
FROM tree_nodes WHERE label != 'Site'
UNION ALL
SELECT 'Site', site_id, label, id, 2, site_id || '/' || parent_id || '/' || id FROM tree_nodes WHERE label = 'Asset'
