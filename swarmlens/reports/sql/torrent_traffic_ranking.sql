WITH swarms AS (
    SELECT date, year, month, day, infohash, count(*) AS ases,
           sum(size_gib * peers * (swarm_peers - peers) / swarm_peers) / 2 AS gib
    FROM as_swarms JOIN sizes USING (infohash) GROUP BY ALL
)
SELECT year, month, day,
       (row_number() OVER (PARTITION BY date ORDER BY round(gib, 6) DESC, infohash))::INT AS rank,
       infohash, ases, gib, gib / nullif(sum(gib) OVER (PARTITION BY date), 0) AS share
FROM swarms QUALIFY rank <= 20
