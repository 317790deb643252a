WITH daily AS (
    SELECT infohash, date, count(DISTINCT peeruid) AS size FROM eligible GROUP BY ALL
), lives AS (
    SELECT infohash, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS active_days,
           count(DISTINCT peeruid) AS peers
    FROM eligible GROUP BY infohash
), peaks AS (
    SELECT infohash, max(size) AS peak_peers, first(date ORDER BY size DESC, date) AS peak_date
    FROM daily GROUP BY infohash
), later_days AS (
    SELECT infohash, peak_peers, later::INT AS later, peak_date + later::INT AS date
    FROM (SELECT *, unnest(range(1, last_date - peak_date + 2)) AS later FROM lives JOIN peaks USING (infohash))
), halves AS (
    SELECT infohash, min(later) AS half_life_days
    FROM later_days LEFT JOIN daily USING (infohash, date)
    WHERE coalesce(size, 0) <= peak_peers / 2 AND date <= (SELECT max(date) FROM daily) GROUP BY infohash
)
SELECT * FROM lives JOIN peaks USING (infohash) LEFT JOIN halves USING (infohash)
