SELECT r.asset_id, r.site_id, r.building_id, b.site_id AS registered_site_id, a.building_id AS registered_building_id,
       count(*) AS reading_count, min(ingestion_timestamp) AS first_seen, max(ingestion_timestamp) AS last_seen
FROM silver_readings r JOIN assets a ON a.asset_id = r.asset_id LEFT JOIN buildings b ON b.building_id = a.building_id
WHERE r.building_id != a.building_id OR r.site_id != b.site_id
GROUP BY ALL
