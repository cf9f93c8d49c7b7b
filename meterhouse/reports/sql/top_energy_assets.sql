SELECT asset_id, sum(kw)::DOUBLE AS total_energy,
       (row_number() OVER (ORDER BY sum(kw) DESC NULLS LAST, asset_id))::INT AS position
FROM silver_readings
GROUP BY asset_id
QUALIFY position <= 10
