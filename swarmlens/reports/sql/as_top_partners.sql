WITH links AS (
    SELECT src, dst, sum(weight) AS gib FROM as_pair_traffic GROUP BY ALL
), partners AS (
    SELECT src AS asnumber, dst AS partner, gib FROM links UNION ALL SELECT dst, src, gib FROM links
)
SELECT asnumber, (row_number() OVER (PARTITION BY asnumber ORDER BY round(gib, 6) DESC, partner))::INT AS rank,
       partner, gib, gib / nullif(sum(gib) OVER (PARTITION BY asnumber), 0) AS share
FROM partners QUALIFY rank <= 5
