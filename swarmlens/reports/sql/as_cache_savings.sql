WITH wanted AS (
    SELECT *, row_number() OVER (PARTITION BY asnumber ORDER BY peers DESC, infohash) <= 10 AS is_cached
    FROM (SELECT asnumber, infohash, count(DISTINCT peeruid) AS peers FROM eligible GROUP BY ALL)
    JOIN sizes USING (infohash) WHERE asnumber <> 0
)
SELECT asnumber, count(*) FILTER (is_cached) AS cached, sum(size_gib) FILTER (is_cached) AS cache_gib,
       sum(size_gib * (peers - 1)) FILTER (is_cached) AS saved_gib, sum(size_gib * peers) AS demand_gib
FROM wanted GROUP BY asnumber
