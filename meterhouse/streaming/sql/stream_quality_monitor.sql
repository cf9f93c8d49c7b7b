SELECT date_trunc('hour', ingestion_timestamp) AS hour, column_name, count(broken) AS evaluated,
       count(*) FILTER (broken) AS unexpected, count(*) FILTER (broken) = 0 AS success
FROM rule_outcomes
GROUP BY ALL
