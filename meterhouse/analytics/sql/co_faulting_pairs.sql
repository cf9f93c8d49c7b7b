WITH counted AS (SELECT *, count(*) OVER (PARTITION BY asset_id) AS hours FROM sited_fault_hours)
SELECT site_id, a.asset_id AS asset_a, b.asset_id AS asset_b, count(*) AS shared_hours,
       count(*) / (max(a.hours + b.hours) - count(*)) AS overlap
FROM counted a JOIN counted b USING (site_id, hour)
WHERE a.asset_id < b.asset_id
GROUP BY ALL
HAVING count(*) >= 2
