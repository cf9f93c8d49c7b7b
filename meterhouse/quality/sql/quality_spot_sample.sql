WITH newest AS (
    SELECT telemetry_id, ingestion_timestamp, (count(*) FILTER (broken))::INT AS failed_rules
    FROM rule_outcomes GROUP BY ALL
    ORDER BY ingestion_timestamp DESC, telemetry_id DESC LIMIT 1000
)
SELECT *, max(failed_rules) OVER () = 0 AS suite_success FROM newest
