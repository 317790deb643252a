WITH known AS (
    SELECT asnumber, country, count(DISTINCT peeruid) AS peers FROM identified WHERE country <> 'null' GROUP BY ALL
), homes AS (
    SELECT asnumber, first(country ORDER BY peers DESC, country) AS home_country,
           max(peers) / sum(peers) AS home_share, count(*) AS countries
    FROM known GROUP BY asnumber
), ases AS (
    SELECT asnumber, count(*) FILTER (country IS NULL OR country = 'null') AS unlocated
    FROM identified WHERE asnumber <> 0 GROUP BY asnumber
)
SELECT asnumber, home_country, home_share, coalesce(countries, 0) AS countries,
       CASE WHEN home_country IS NULL THEN 0 ELSE unlocated END AS fillable
FROM ases LEFT JOIN homes USING (asnumber)
