SELECT asset_id FROM assets
EXCEPT
SELECT asset_id FROM silver_readings WHERE ingestion_timestamp >= TIMESTAMP '2024-03-17'
