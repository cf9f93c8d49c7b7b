-- The first work order for each asset and failure time, with a known cause and a possible repair time.
SELECT asset_id, component, UTC(failed_at) AS failed_at, repaired_at IS NULL AS is_open,
       CASE WHEN m.repaired_at >= m.failed_at THEN UTC(repaired_at) END AS repaired_at,
       CASE lower(trim(cause, ' ')) WHEN 'wear' THEN 'Wear' WHEN 'supply' THEN 'Supply'
            WHEN 'nothingfound' THEN 'NothingFound' ELSE 'Unknown' END AS cause
FROM maintenance_log m
WHERE asset_id IS NOT NULL AND m.failed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset_id, m.failed_at ORDER BY work_order_id) = 1
