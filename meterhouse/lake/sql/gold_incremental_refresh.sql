WITH counted AS (
    SELECT strftime(event_time, '%Y-%m-%d') AS date, site_id, building_id, asset_id, count(*) AS reading_count,
           max(ingestion_timestamp) AS last_arrival
    FROM silver_readings GROUP BY ALL
)
SELECT * EXCLUDE (last_arrival), max(last_arrival) OVER (PARTITION BY date) >= TIMESTAMP '2024-03-17' AS refreshed
FROM counted
