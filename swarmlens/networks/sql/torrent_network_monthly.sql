WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY year, month, peeruid) AS k
    FROM (SELECT DISTINCT year, month, peeruid, infohash FROM eligible)
)
SELECT year, month, a.infohash AS src, b.infohash AS dst, count(*) AS weight,
       sum(1 / (a.k - 1)) AS fractional_weight
FROM sets a JOIN sets b USING (year, month, peeruid) WHERE a.infohash < b.infohash GROUP BY ALL
