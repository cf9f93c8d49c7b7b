WITH RECURSIVE items AS (
    SELECT DISTINCT asset_id, event_time::DATE AS date, message FROM unique_events
    WHERE asset_id IS NOT NULL AND event_time IS NOT NULL AND message IS NOT NULL
), baskets AS (
    SELECT count(DISTINCT (asset_id, date)) AS total FROM items
), common AS (
    SELECT * FROM items QUALIFY 100 * count(*) OVER (PARTITION BY message) >= greatest(500, (SELECT total FROM baskets))
), subsets AS (
    SELECT asset_id, date, [message] AS messages FROM common
    UNION ALL
    SELECT asset_id, date, list_append(messages, message) FROM subsets JOIN common USING (asset_id, date)
    WHERE message > messages[-1]
)
SELECT messages, count(*) AS basket_count, count(*) / (SELECT total FROM baskets) AS support
FROM subsets
WHERE len(messages) >= 2
GROUP BY messages
HAVING count(*) >= 5 AND 100 * count(*) >= (SELECT total FROM baskets)
