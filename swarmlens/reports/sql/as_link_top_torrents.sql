SELECT src, dst, (row_number() OVER (PARTITION BY src, dst ORDER BY round(gib, 6) DESC, infohash))::INT AS rank,
       infohash, gib, sum(gib) OVER (PARTITION BY src, dst) AS link_gib
FROM (SELECT src, dst, infohash, sum(weight) AS gib FROM as_pair_traffic GROUP BY ALL) QUALIFY rank <= 3
