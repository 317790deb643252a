WITH reaches AS (
    SELECT country, count(*)::DOUBLE AS reach, (SELECT count(DISTINCT (date, infohash)) FROM country_swarms) AS n
    FROM country_swarms GROUP BY country
)
SELECT src, dst, swarms, a.reach * b.reach / a.n AS expected,
       CASE WHEN greatest(a.reach, b.reach) < a.n
            THEN (swarms - expected) / sqrt(expected * (1 - a.reach / a.n) * (a.n - b.reach) / (a.n - 1))
       END AS z_score
FROM (SELECT src, dst, count(*) AS swarms FROM country_pairs GROUP BY ALL)
JOIN reaches a ON a.country = src JOIN reaches b ON b.country = dst
