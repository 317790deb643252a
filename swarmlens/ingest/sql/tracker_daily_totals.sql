SELECT year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day, infohash, reports, seeders,
       leechers, leecher_factor
FROM tracker_sums
