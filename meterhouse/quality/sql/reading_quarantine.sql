SELECT telemetry_id, asset_id, ingestion_timestamp, string_agg(column_name, ',' ORDER BY place) AS failed_columns
FROM rule_outcomes
WHERE broken
GROUP BY ALL
