WITH starts AS (
    SELECT asset_id, fault_time FROM timed_faults
    WHERE fault_time >= TIMESTAMP '2024-02-12' AND fault_time < TIMESTAMP '2024-03-18'
    QUALIFY (fault_time <= lag(fault_time) OVER (PARTITION BY asset_id ORDER BY fault_time) + INTERVAL 6 HOUR)
            IS NOT TRUE
), spans AS (
    SELECT *, date_diff('microsecond', lag(fault_time) OVER (PARTITION BY asset_id ORDER BY fault_time), fault_time)
              / 3.6e9 AS hours
    FROM starts
)
SELECT asset_type, manufacturer, count(DISTINCT asset_id) AS asset_count,
       count(DISTINCT asset_id) FILTER (fault_time IS NOT NULL) AS failed_assets, count(fault_time) AS failures,
       avg(hours) AS mean_hours_between
FROM assets LEFT JOIN spans USING (asset_id)
GROUP BY ALL
