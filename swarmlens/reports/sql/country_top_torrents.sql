SELECT country, (row_number() OVER (PARTITION BY country ORDER BY peers DESC, infohash))::INT AS rank, infohash,
       peers, peers / sum(peers) OVER (PARTITION BY country) AS country_share,
       country_share / (sum(peers) OVER (PARTITION BY infohash) / sum(peers) OVER ()) AS lift
FROM (SELECT country, infohash, count(DISTINCT peeruid) AS peers FROM eligible GROUP BY ALL)
WHERE country <> 'null' QUALIFY rank <= 10
