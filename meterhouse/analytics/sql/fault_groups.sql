WITH RECURSIVE links AS (
    SELECT a.asset_id AS here, b.asset_id AS there
    FROM sited_fault_hours a JOIN sited_fault_hours b USING (site_id, hour)
    GROUP BY ALL HAVING count(*) >= 2
), reach AS (
    SELECT asset_id, site_id, asset_id AS reached FROM sited_fault_hours
    UNION
    SELECT asset_id, site_id, there FROM reach JOIN links ON here = reached
)
SELECT asset_id, site_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
