WITH seen AS (
    SELECT year, month, day, infohash, count(DISTINCT peeruid) AS peers FROM identified GROUP BY ALL
), reported AS (
    SELECT year, month, day, infohash, count(*) AS reports, median(total) AS reported_peers
    FROM usable_reports GROUP BY ALL
)
SELECT year, month, day, infohash, coalesce(peers, 0) AS peers, coalesce(reports, 0) AS reports, reported_peers,
       coalesce(peers, 0) / nullif(reported_peers, 0) AS coverage
FROM seen FULL JOIN reported USING (year, month, day, infohash)
