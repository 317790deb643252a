WITH loads AS (
    SELECT year, month, day, hour, asnumber, sum(size_gib * peers * (swarm_peers - peers) / swarm_peers) AS gib
    FROM hourly_as_swarms JOIN sizes USING (infohash) GROUP BY ALL
), filled AS (
    SELECT year, month, asnumber, coalesce(gib, 0) AS gib
    FROM (SELECT DISTINCT year, month, day, hour FROM loads)
    JOIN (SELECT DISTINCT year, month, asnumber FROM loads) USING (year, month)
    LEFT JOIN loads USING (year, month, day, hour, asnumber)
)
SELECT year, month, asnumber, count(*) AS hours, max(gib) AS peak_gib,
       list(gib ORDER BY gib)[ceil(95 * count(*) / 100)::INT] AS p95_gib
FROM filled GROUP BY year, month, asnumber
