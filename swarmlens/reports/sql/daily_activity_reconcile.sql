WITH seen AS (
    SELECT year, month, day, peeruid, count(DISTINCT infohash) AS seen FROM identified GROUP BY ALL
), reported AS (
    SELECT year, month, day, peeruid, count(DISTINCT shared) AS versions, min(shared) AS shared,
           bool_or(shared BETWEEN 1 AND 10) AS is_admitted
    FROM activity WHERE shared IS NOT NULL GROUP BY year, month, day, peeruid
)
SELECT year, month, day,
       CASE WHEN versions IS NULL THEN 'unreported' WHEN seen.seen IS NULL THEN 'unseen'
            WHEN versions > 1 THEN 'conflict' WHEN shared = seen.seen THEN 'equal'
            WHEN shared > seen.seen THEN 'higher' ELSE 'lower' END AS status,
       count(*) AS peers,
       count(*) FILTER (coalesce(is_admitted, false) <> coalesce(seen.seen <= 10, false)) AS cap_differs
FROM seen FULL JOIN reported USING (year, month, day, peeruid) GROUP BY ALL
