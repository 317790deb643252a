WITH links AS (
    SELECT date, year, month, day, src, dst, sum(weight) AS gib FROM as_pair_traffic GROUP BY ALL HAVING gib > 0
), masses AS (
    SELECT date, asnumber, count(DISTINCT peeruid) AS peers FROM eligible GROUP BY ALL
)
SELECT year, month, day, count(*) AS edges, regr_intercept(ln(gib), ln(a.peers * b.peers)) AS intercept,
       regr_slope(ln(gib), ln(a.peers * b.peers)) AS slope
FROM links
JOIN masses a ON a.date = links.date AND a.asnumber = src
JOIN masses b ON b.date = links.date AND b.asnumber = dst
GROUP BY year, month, day HAVING count(*) >= 10 AND count(DISTINCT a.peers * b.peers) >= 2
