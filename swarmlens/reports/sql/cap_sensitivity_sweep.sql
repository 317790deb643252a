WITH kept AS (
    SELECT DISTINCT max_torrents, s.year, s.month, s.day, peeruid, infohash, country
    FROM identified s
    JOIN (SELECT *, unnest([1, 2, 5, 10, 50, 1000]) AS max_torrents FROM activity) USING (peeruid, date)
    WHERE country <> 'null' AND shared BETWEEN 1 AND max_torrents
), swarms AS (
    SELECT DISTINCT max_torrents, year, month, day, infohash, country FROM kept
), networks AS (
    SELECT max_torrents, year, month, day, count(DISTINCT (a.country, b.country)) AS edges,
           count(*) AS total_weight
    FROM swarms a JOIN swarms b USING (max_torrents, year, month, day, infohash)
    WHERE a.country < b.country GROUP BY ALL
), populations AS (
    SELECT max_torrents, year, month, day, count(DISTINCT peeruid) AS peers,
           count(DISTINCT infohash) AS torrents
    FROM kept GROUP BY ALL
)
SELECT populations.*, coalesce(edges, 0) AS edges, coalesce(total_weight, 0) AS total_weight
FROM populations LEFT JOIN networks USING (max_torrents, year, month, day)
