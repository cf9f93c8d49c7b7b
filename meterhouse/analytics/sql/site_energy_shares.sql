WITH totals AS (
    SELECT site_id, asset_id, sum(kw) AS energy, nullif(sum(sum(kw)) OVER (PARTITION BY site_id), 0)::DOUBLE AS whole
    FROM silver_readings WHERE kw IS NOT NULL GROUP BY site_id, asset_id
)
SELECT site_id, asset_id, energy::DOUBLE AS total_energy, (row_number() OVER ranked)::INT AS position,
       energy::DOUBLE / whole AS share, (sum(energy) OVER ranked)::DOUBLE / whole AS cumulative_share
FROM totals
WINDOW ranked AS (PARTITION BY site_id ORDER BY energy DESC, asset_id)
