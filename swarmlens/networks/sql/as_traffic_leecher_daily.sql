SELECT year, month, day, src, dst, sum(weight * leecher_factor) AS weight
FROM as_pair_traffic JOIN tracker_sums USING (date, infohash) GROUP BY ALL
