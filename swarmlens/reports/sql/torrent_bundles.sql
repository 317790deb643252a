WITH baskets AS (
    SELECT DISTINCT peeruid, infohash FROM eligible
), singles AS (
    SELECT infohash, count(*)::DOUBLE AS peers FROM baskets GROUP BY ALL
), doubles AS (
    SELECT a.infohash AS x, b.infohash AS y, count(*) AS peers
    FROM baskets a JOIN baskets b USING (peeruid) WHERE x < y GROUP BY ALL
), triples AS (
    SELECT a.infohash AS torrent_a, b.infohash AS torrent_b, c.infohash AS torrent_c, count(*) AS peers
    FROM baskets a JOIN baskets b USING (peeruid) JOIN baskets c USING (peeruid)
    WHERE torrent_a < torrent_b AND torrent_b < torrent_c GROUP BY ALL HAVING count(*) >= 5
)
SELECT t.*, t.peers * (SELECT count(DISTINCT peeruid) FROM baskets) ** 2 / (a.peers * b.peers * c.peers) AS lift,
       t.peers / least(ab.peers, ac.peers, bc.peers) AS confidence
FROM triples t
JOIN singles a ON a.infohash = torrent_a
JOIN singles b ON b.infohash = torrent_b
JOIN singles c ON c.infohash = torrent_c
JOIN doubles ab ON ab.x = torrent_a AND ab.y = torrent_b
JOIN doubles ac ON ac.x = torrent_a AND ac.y = torrent_c
JOIN doubles bc ON bc.x = torrent_b AND bc.y = torrent_c
