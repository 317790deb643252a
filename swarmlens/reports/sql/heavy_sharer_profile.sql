WITH heavy AS (
    SELECT DISTINCT peeruid, date, true AS is_heavy
    FROM activity ANTI JOIN admitted USING (peeruid, date) WHERE shared > 10
), peer_days AS (
    SELECT asnumber, peeruid, date, count(DISTINCT infohash) AS k FROM identified WHERE asnumber <> 0 GROUP BY ALL
)
SELECT asnumber, count(DISTINCT peeruid) FILTER (is_heavy) AS heavy_peers,
       count(*) FILTER (is_heavy) AS heavy_peer_days, (sum(k) FILTER (is_heavy))::BIGINT AS heavy_memberships,
       heavy_memberships / sum(k) AS membership_share,
       (sum(k * (k - 1) // 2) FILTER (is_heavy))::BIGINT AS pairs_avoided
FROM peer_days LEFT JOIN heavy USING (peeruid, date) GROUP BY asnumber HAVING heavy_peer_days > 0
