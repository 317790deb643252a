SELECT year, month, day, src, dst, sum(min_peers)::BIGINT AS weight FROM country_pairs GROUP BY ALL
