SELECT year, month, day, src, dst, count(*) AS weight FROM torrent_pairs GROUP BY ALL
