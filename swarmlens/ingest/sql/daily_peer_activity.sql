SELECT peeruid, year, month, day, count(DISTINCT infohash) AS shared FROM identified GROUP BY ALL
