WITH terms AS (
    SELECT 'torrent_network' AS network, date, src, dst, 1::DOUBLE AS weight FROM torrent_pairs
    UNION ALL SELECT 'country_network', date, src, dst, 1 FROM country_pairs
    UNION ALL SELECT 'as_network', date, src::TEXT, dst::TEXT, 1 FROM as_pairs
    UNION ALL SELECT 'country_network_weighted', date, src, dst, min_peers FROM country_pairs
    UNION ALL SELECT 'as_traffic', date, src::TEXT, dst::TEXT, weight FROM as_pair_traffic
    UNION ALL SELECT 'as_traffic_leecher_daily', date, src::TEXT, dst::TEXT, weight * leecher_factor
              FROM as_pair_traffic JOIN tracker_sums USING (date, infohash)
), links AS (
    SELECT network, src, dst, sum(weight) AS weight FROM terms WHERE date = DATE '2016-02-29' GROUP BY ALL
), ends AS (
    SELECT network, weight, unnest([src, dst]) AS node FROM links
), networks AS (
    SELECT unnest(['torrent_network', 'country_network', 'as_network', 'country_network_weighted',
                   'as_traffic', 'as_traffic_leecher_daily']) AS network
)
SELECT network, count(DISTINCT node) AS nodes, count(node) // 2 AS edges,
       coalesce(sum(weight), 0) / 2 AS total_weight
FROM networks LEFT JOIN ends USING (network) GROUP BY network
