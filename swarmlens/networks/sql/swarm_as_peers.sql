SELECT year, month, day, infohash, asnumber, peers, swarm_peers, size_gib FROM as_swarms JOIN sizes USING (infohash)
