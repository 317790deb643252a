WITH demand AS (
    SELECT date, year, month, day, asnumber, count(DISTINCT (peeruid, infohash)) AS memberships
    FROM eligible WHERE asnumber <> 0 GROUP BY ALL
)
SELECT today.year, today.month, today.day, today.asnumber, today.memberships,
       median(coalesce(earlier.memberships, 0))::BIGINT AS baseline
FROM demand today
JOIN (SELECT DISTINCT date FROM demand) crawled ON crawled.date BETWEEN today.date - 7 AND today.date - 1
LEFT JOIN demand earlier ON earlier.date = crawled.date AND earlier.asnumber = today.asnumber
GROUP BY 1, 2, 3, 4, 5
HAVING count(*) = 7 AND today.memberships >= 10 AND today.memberships > 3 * baseline
