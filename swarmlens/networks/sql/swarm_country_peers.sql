SELECT year, month, day, infohash, country, peers, peers / swarm_peers AS share FROM country_swarms
