SELECT year, month, day, infohash, src, dst, src_peers, dst_peers, swarm_peers, weight FROM as_pair_traffic
