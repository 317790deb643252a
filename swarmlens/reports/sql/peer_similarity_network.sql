WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY peeruid) AS size
    FROM (SELECT DISTINCT peeruid, infohash FROM identified) QUALIFY size >= 5
)
SELECT a.peeruid AS src, b.peeruid AS dst, count(*) AS common_torrents,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sets a JOIN sets b USING (infohash) WHERE a.peeruid < b.peeruid
GROUP BY a.peeruid, b.peeruid, a.size, b.size HAVING common_torrents >= 5 AND jaccard >= 0.5
