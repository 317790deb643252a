WITH links AS (
    SELECT DISTINCT date, src, dst FROM as_pairs
), changes AS (
    SELECT date, count(*) FILTER (today AND yesterday) AS kept, count(*) FILTER (yesterday IS NULL) AS added,
           count(*) FILTER (today IS NULL) AS dropped
    FROM (SELECT *, true AS today FROM links)
    FULL JOIN (SELECT date + 1 AS date, src, dst, true AS yesterday FROM links) USING (date, src, dst)
    GROUP BY date
)
SELECT year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day, kept, added, dropped,
       kept / (kept + added + dropped) AS stability
FROM changes WHERE kept + added > 0
