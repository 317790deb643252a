WITH links AS (
    SELECT year, month, day, src, dst, sum(weight) AS weight FROM as_pair_traffic GROUP BY ALL
)
SELECT 10 AS max_torrents, year, month, day, count(DISTINCT node) AS vertices, count(*) // 2 AS edges,
       sum(weight) / 2 AS total_weight, min(weight) AS min_weight
FROM (SELECT *, unnest([src, dst]) AS node FROM links) GROUP BY year, month, day
