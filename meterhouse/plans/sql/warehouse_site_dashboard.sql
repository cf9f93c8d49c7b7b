WITH members AS (SELECT site_id, asset_id, sum(energy) AS energy FROM accepted_energy GROUP BY ALL),
severe AS (SELECT asset_id, count(*) AS events FROM accepted_events WHERE severity = 'High' GROUP BY ALL)
SELECT site_id, sum(energy)::DOUBLE AS total_energy, count(asset_id) AS active_assets,
       coalesce(sum(events), 0)::BIGINT AS high_severity_events
FROM accepted_sites LEFT JOIN members USING (site_id) LEFT JOIN severe USING (asset_id)
GROUP BY ALL
