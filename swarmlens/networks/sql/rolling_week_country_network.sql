WITH located AS (
    SELECT * FROM eligible WHERE country <> 'null'
), weeks AS (
    SELECT e.year, e.month, e.day, infohash, country, count(DISTINCT peeruid) AS peers
    FROM (SELECT DISTINCT date, year, month, day FROM located) e
    JOIN located s ON s.date BETWEEN e.date - 6 AND e.date GROUP BY ALL
)
SELECT year, month, day, a.country AS src, b.country AS dst, count(*) AS torrents,
       sum(least(a.peers, b.peers))::BIGINT AS overlap
FROM weeks a JOIN weeks b USING (year, month, day, infohash) WHERE a.country < b.country GROUP BY ALL
