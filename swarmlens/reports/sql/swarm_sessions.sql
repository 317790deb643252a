WITH hours AS (
    SELECT DISTINCT peeruid, infohash, date, hour, hour_index FROM timed JOIN admitted USING (peeruid, date)
), gaps AS (
    SELECT *, hour_index - lag(hour_index) OVER (PARTITION BY peeruid, infohash ORDER BY hour_index) AS gap
    FROM hours
), stays AS (
    SELECT *, count(*) FILTER (gap > 2) OVER (PARTITION BY peeruid, infohash ORDER BY hour_index) AS stay
    FROM gaps
)
SELECT peeruid, infohash, min(date) AS start_date, arg_min(hour, hour_index) AS start_hour,
       max(hour_index) - min(hour_index) + 1 AS span_hours, count(*) AS seen_hours
FROM stays GROUP BY peeruid, infohash, stay
