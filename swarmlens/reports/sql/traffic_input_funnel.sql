SELECT year, month, day,
       CASE WHEN infohash IS NULL OR peeruid IS NULL THEN 'no_id'
            WHEN NOT EXISTS (FROM activity a WHERE a.peeruid = s.peeruid AND a.date = s.date) THEN 'no_activity'
            WHEN NOT EXISTS (FROM admitted a WHERE a.peeruid = s.peeruid AND a.date = s.date) THEN 'outside_cap'
            WHEN asnumber IS NULL OR asnumber = 0 THEN 'unknown_as'
            WHEN NOT EXISTS (FROM torrents WHERE info_hash = s.infohash) THEN 'unlisted'
            WHEN NOT EXISTS (FROM usable_reports r WHERE r.infohash = s.infohash AND r.date = s.date)
                THEN 'unreported'
            ELSE 'used' END AS outcome,
       count(*) AS sightings, count(DISTINCT peeruid) AS peers, count(DISTINCT infohash) AS torrents
FROM all_sightings s WHERE date IS NOT NULL GROUP BY 1, 2, 3, 4
