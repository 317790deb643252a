WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY infohash) AS audience
    FROM (SELECT DISTINCT peeruid, infohash FROM eligible)
), scores AS (
    SELECT a.infohash, b.infohash AS other, count(*) AS common_peers,
           count(*) / (a.audience + b.audience - count(*)) AS jaccard
    FROM members a JOIN members b USING (peeruid)
    WHERE a.infohash <> b.infohash GROUP BY a.infohash, b.infohash, a.audience, b.audience
)
SELECT infohash,
       (row_number() OVER (PARTITION BY infohash ORDER BY jaccard DESC, common_peers DESC, other))::INT AS rank,
       other, common_peers, jaccard
FROM scores QUALIFY rank <= 10
