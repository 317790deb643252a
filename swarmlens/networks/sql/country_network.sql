SELECT year, month, day, src, dst, count(*) AS weight FROM country_pairs GROUP BY ALL
