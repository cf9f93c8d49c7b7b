SELECT building_id, time_bucket(INTERVAL 1 HOUR, ingestion_timestamp) AS hour, count(*) AS reading_count
FROM silver_readings
GROUP BY ALL
