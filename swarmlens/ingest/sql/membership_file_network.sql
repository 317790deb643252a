WITH dumped AS (
    SELECT DISTINCT split_part(line, chr(9), 1) AS infohash, split_part(line, chr(9), 2) AS peeruid
    FROM membership_lines WHERE infohash <> '' AND peeruid <> ''
), ordinary AS (
    SELECT * FROM dumped QUALIFY count(*) OVER (PARTITION BY peeruid) <= 10
)
SELECT a.infohash AS src, b.infohash AS dst, count(*) AS weight
FROM ordinary a JOIN ordinary b USING (peeruid) WHERE a.infohash < b.infohash GROUP BY ALL
