SELECT year, month, day, asnumber, sum(size_gib * peers) AS demand_gib,
       sum(size_gib * peers * peers / swarm_peers) AS local_gib,
       sum(size_gib * peers * (swarm_peers - peers) / swarm_peers) AS external_gib,
       local_gib / nullif(demand_gib, 0) AS local_share
FROM as_swarms JOIN sizes USING (infohash) GROUP BY year, month, day, asnumber
