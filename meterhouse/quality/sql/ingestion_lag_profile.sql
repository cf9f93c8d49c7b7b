WITH lags AS (
    SELECT site_id, ingestion_timestamp::DATE AS arrival_date,
           date_diff('microsecond', event_time, ingestion_timestamp) / 1e6 AS seconds
    FROM timed_readings
)
SELECT site_id, arrival_date, count(*) AS reading_count, count(*) FILTER (seconds < 0) AS ahead_count,
       count(*) FILTER (seconds > 3600) AS late_count,
       list_sort(list(seconds))[(count(*) * 50 + 99) // 100] AS median_lag,
       list_sort(list(seconds))[(count(*) * 95 + 99) // 100] AS p95_lag, max(seconds) AS max_lag
FROM lags
GROUP BY site_id, arrival_date
