SELECT year, month, day, infohash, asnumber,
       (row_number() OVER (PARTITION BY date, infohash ORDER BY asnumber))::INT AS position,
       peers, swarm_peers, size_gib, seeders, leechers
FROM as_swarms JOIN sizes USING (infohash) JOIN tracker_sums USING (date, infohash)
