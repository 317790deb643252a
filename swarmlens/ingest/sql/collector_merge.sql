WITH collected AS (
    SELECT year, month, day, hour, infohash, peeruid, collector,
           nullif(asnumber, 0) AS asnumber, nullif(country, 'null') AS country
    FROM (
        SELECT *, 'first' AS collector FROM torrentsperip
        UNION ALL BY NAME
        SELECT *, 'second' AS collector FROM sighting_log
    )
    WHERE infohash IS NOT NULL AND peeruid IS NOT NULL AND hour BETWEEN 0 AND 23
      AND year BETWEEN 1 AND 9999 AND try(make_date(year, month, day)) IS NOT NULL
)
SELECT year, month, day, hour, infohash, peeruid, asnumber, country,
       CASE WHEN count(DISTINCT collector) OVER sighting = 2 THEN 'both' ELSE collector END AS seen_by,
       count(DISTINCT asnumber) OVER sighting > 1 OR count(DISTINCT country) OVER sighting > 1 AS conflict
FROM collected
WINDOW sighting AS (PARTITION BY year, month, day, hour, infohash, peeruid)
QUALIFY row_number() OVER (sighting ORDER BY asnumber IS NULL, country IS NULL, collector, asnumber, country) = 1
