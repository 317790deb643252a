SELECT a.year, a.month, a.day, a.country AS src, b.country AS dst,
       sum(size_gib * a.peers * b.peers / a.swarm_peers) AS weight
FROM country_swarms a JOIN country_swarms b USING (date, infohash) JOIN sizes USING (infohash)
WHERE a.country <= b.country GROUP BY ALL
