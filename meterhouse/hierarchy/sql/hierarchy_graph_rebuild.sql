SELECT label, id, label || ' ' || id AS name, type, parent_id, if(label = 'Site', NULL, 'CONTAINS') AS relationship
FROM tree_nodes
