SELECT asset_type, cause, component, count(*) AS callouts, count(*) FILTER (is_open) AS still_open,
       count(repaired_at) AS timed_repairs,
       avg(date_diff('microsecond', failed_at, repaired_at) / 3.6e9) AS mean_repair_hours,
       max(date_diff('microsecond', failed_at, repaired_at) / 3.6e9) AS max_repair_hours
FROM logged_callouts LEFT JOIN assets USING (asset_id)
GROUP BY ALL
