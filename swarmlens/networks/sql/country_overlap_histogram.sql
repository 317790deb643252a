SELECT year, month, day, src, dst, min_peers, count(*) AS weight FROM country_pairs GROUP BY ALL
