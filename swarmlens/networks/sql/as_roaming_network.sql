WITH places AS (
    SELECT DISTINCT peeruid, date, asnumber FROM eligible WHERE asnumber <> 0
)
SELECT a.asnumber AS src, b.asnumber AS dst, count(*) AS peer_days, count(DISTINCT peeruid) AS peers
FROM places a JOIN places b USING (peeruid, date) WHERE a.asnumber < b.asnumber GROUP BY ALL
