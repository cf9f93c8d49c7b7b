WITH days AS (
    SELECT *, unnest(range(date_trunc('day', failed_at)::TIMESTAMP, repaired_at, INTERVAL 1 DAY)) AS midnight
    FROM logged_callouts
    WHERE cause <> 'NothingFound' AND repaired_at > failed_at
), pieces AS (
    SELECT asset_id, midnight::DATE AS date, greatest(failed_at, midnight) AS began,
           least(repaired_at, midnight + INTERVAL 1 DAY) AS ended
    FROM days
), ordered AS (
    SELECT *, max(ended) OVER (PARTITION BY asset_id, date ORDER BY began, ended
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM pieces
)
SELECT asset_id, date, count(*) FILTER (reached IS NULL OR reached < began) AS outages,
       sum(greatest(date_diff('microsecond', greatest(began, reached), ended), 0) / 3.6e9) AS down_hours
FROM ordered
GROUP BY ALL
