WITH RECURSIVE links AS (
    SELECT year, month, day, src, dst, count(*) AS weight FROM country_pairs GROUP BY ALL
), matrix AS (
    SELECT DISTINCT year, month, day, unnest([src, dst, src, dst]) AS country,
           unnest([dst, src, src, dst]) AS receiver, unnest([weight, weight, 1, 1]) AS weight
    FROM links
), scores AS (
    SELECT DISTINCT 0 AS step, year, month, day, country, 1::DOUBLE AS score FROM matrix
    UNION ALL
    SELECT step + 1, year, month, day, receiver,
           sum(weight * score) / max(sum(weight * score)) OVER (PARTITION BY year, month, day)
    FROM scores JOIN matrix USING (year, month, day, country)
    WHERE step < 20 GROUP BY step, year, month, day, receiver
)
SELECT year, month, day, country, score FROM scores WHERE step = 20
