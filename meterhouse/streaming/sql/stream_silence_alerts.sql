WITH gaps AS (
    SELECT asset_id, ingestion_timestamp AS last_seen,
           lead(ingestion_timestamp) OVER (PARTITION BY asset_id ORDER BY ingestion_timestamp) AS resumed_at
    FROM silver_readings
)
SELECT *, date_diff('microsecond', last_seen, coalesce(resumed_at, TIMESTAMP '2024-03-18')) / 1e6 AS silent_seconds
FROM gaps
WHERE silent_seconds > 86400
