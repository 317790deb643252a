WITH judged AS (
    SELECT date AS obs_date,
           CASE WHEN date IS NULL THEN 'bad_date'
                WHEN infohash IS NULL OR peeruid IS NULL OR infohash = '' OR peeruid = '' THEN 'no_id'
                WHEN NOT regexp_full_match(infohash, '[0-9a-fA-F]{40}') THEN 'bad_infohash'
                WHEN hour IS NULL OR hour NOT BETWEEN 0 AND 23 THEN 'bad_hour'
                WHEN row_number() OVER (PARTITION BY infohash, peeruid, asnumber, country, date, hour) = 1
                    THEN 'loaded'
                ELSE 'repeat' END AS status
    FROM all_sightings
)
SELECT obs_date, status, count(*) AS sightings FROM judged GROUP BY ALL
