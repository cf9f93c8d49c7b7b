SELECT r.asset_id, r.component, r.failed_at, r.repaired_at, min(f.failed_at) AS failed_again_at,
       date_diff('microsecond', r.repaired_at, min(f.failed_at)) / 3.6e9 AS lasted_hours
FROM logged_callouts r
JOIN logged_callouts f ON f.asset_id = r.asset_id AND f.component = r.component
                      AND f.failed_at > r.repaired_at AND f.failed_at <= r.repaired_at + INTERVAL 7 DAY
WHERE r.cause = 'Wear' AND f.cause = 'Wear'
GROUP BY r.asset_id, r.component, r.failed_at, r.repaired_at
