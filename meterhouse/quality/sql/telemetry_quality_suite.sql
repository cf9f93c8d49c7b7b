SELECT column_name, rule, count(broken) AS evaluated, count(*) FILTER (broken) AS unexpected,
       100 * unexpected / nullif(evaluated, 0) AS unexpected_pct, unexpected = 0 AS success,
       NOT EXISTS (SELECT 1 FROM rule_outcomes WHERE broken) AS suite_success
FROM rule_outcomes
GROUP BY column_name, rule
