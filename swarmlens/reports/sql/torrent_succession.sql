WITH starts AS (
    SELECT peeruid, infohash, min(hour_index) AS started FROM timed JOIN admitted USING (peeruid, date) GROUP BY ALL
)
SELECT a.infohash AS src, b.infohash AS dst, count(*) AS peers, avg(b.started - a.started) AS mean_gap_hours
FROM starts a JOIN starts b USING (peeruid) WHERE b.started - a.started BETWEEN 1 AND 48 GROUP BY ALL
