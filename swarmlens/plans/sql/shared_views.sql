-- The views that every SQL definition builds on, with the standard cap of 10.
WITH all_sightings AS (
    SELECT *, CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END AS date
    FROM torrentsperip
), identified AS (
    SELECT * FROM all_sightings WHERE date IS NOT NULL AND infohash IS NOT NULL AND peeruid IS NOT NULL
), timed AS (
    SELECT *, 24 * (date - DATE '1970-01-01') + hour AS hour_index FROM identified WHERE hour BETWEEN 0 AND 23
), activity AS (
    SELECT *, try(make_date(year, month, day)) AS date
    FROM dailysharedtorrents
    WHERE peeruid IS NOT NULL AND year BETWEEN 1 AND 9999 AND date IS NOT NULL
), admitted AS (
    SELECT DISTINCT peeruid, date FROM activity WHERE shared BETWEEN 1 AND 10
), eligible AS (
    SELECT * FROM identified JOIN admitted USING (peeruid, date)
), catalog_entries AS (
    SELECT *, coalesce(torrent_size::DOUBLE, 0)
              * CASE size_unit WHEN 'KB' THEN 2 ** 10 WHEN 'MB' THEN 2 ** 20 WHEN 'GB' THEN 2 ** 30 ELSE 1 END
              AS bytes
    FROM (SELECT DISTINCT info_hash, torrent_size, size_unit FROM torrents WHERE info_hash IS NOT NULL)
), sizes AS (
    SELECT info_hash AS infohash, sum(bytes) / 2 ** 30 AS size_gib FROM catalog_entries GROUP BY info_hash
), usable_reports AS (
    SELECT *, try(make_date(year, month, day)) AS date
    FROM intervaltrackerstats
    WHERE infohash IS NOT NULL AND total <> 0 AND year BETWEEN 1 AND 9999 AND date IS NOT NULL
), tracker_sums AS (
    SELECT date, infohash, count(*) AS reports,
           coalesce(sum(seeder), 0)::BIGINT AS seeders, coalesce(sum(leecher), 0)::BIGINT AS leechers,
           CASE WHEN seeders = 0 OR seeders + leechers = 0 THEN 0 ELSE leechers / (seeders + leechers) END
               AS leecher_factor
    FROM usable_reports GROUP BY date, infohash
), country_swarms AS (
    SELECT date, year, month, day, infohash, country, count(DISTINCT peeruid) AS peers,
           (sum(count(DISTINCT peeruid)) OVER (PARTITION BY date, infohash))::BIGINT AS swarm_peers
    FROM eligible WHERE country <> 'null' GROUP BY date, year, month, day, infohash, country
), as_swarms AS (
    SELECT date, year, month, day, infohash, asnumber, count(DISTINCT peeruid) AS peers,
           (sum(count(DISTINCT peeruid)) OVER (PARTITION BY date, infohash))::BIGINT AS swarm_peers
    FROM eligible WHERE asnumber <> 0 GROUP BY date, year, month, day, infohash, asnumber
), hourly_as_swarms AS (
    SELECT date, year, month, day, hour, infohash, asnumber, count(DISTINCT peeruid) AS peers,
           (sum(count(DISTINCT peeruid)) OVER (PARTITION BY date, hour, infohash))::BIGINT AS swarm_peers
    FROM eligible WHERE asnumber <> 0 AND hour BETWEEN 0 AND 23
    GROUP BY date, year, month, day, hour, infohash, asnumber
), peer_torrents AS (
    SELECT DISTINCT date, year, month, day, peeruid, infohash FROM eligible
), torrent_pairs AS (
    SELECT date, a.year, a.month, a.day, peeruid, a.infohash AS src, b.infohash AS dst
    FROM peer_torrents a JOIN peer_torrents b USING (date, peeruid) WHERE a.infohash < b.infohash
), country_pairs AS (
    SELECT date, a.year, a.month, a.day, infohash, a.country AS src, b.country AS dst,
           least(a.peers, b.peers) AS min_peers
    FROM country_swarms a JOIN country_swarms b USING (date, infohash) WHERE a.country < b.country
), as_pairs AS (
    SELECT date, a.year, a.month, a.day, infohash, a.asnumber AS src, b.asnumber AS dst,
           a.peers AS src_peers, b.peers AS dst_peers, a.swarm_peers
    FROM as_swarms a JOIN as_swarms b USING (date, infohash) WHERE a.asnumber < b.asnumber
), as_pair_traffic AS (
    SELECT *, size_gib * src_peers * dst_peers / swarm_peers AS weight FROM as_pairs JOIN sizes USING (infohash)
), hourly_leecher_traffic AS (
    SELECT a.year, a.month, a.day, hour, a.asnumber AS src, b.asnumber AS dst,
           sum(size_gib * a.peers * b.peers / a.swarm_peers * leecher_factor) AS weight
    FROM hourly_as_swarms a
    JOIN hourly_as_swarms b USING (date, hour, infohash)
    JOIN sizes USING (infohash)
    JOIN tracker_sums USING (date, infohash)
    WHERE a.asnumber < b.asnumber GROUP BY ALL
), parsed_lines AS (
    SELECT path, line, len(fields) AS field_count,
           CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN try_cast(fields[1] AS BIGINT) END AS src,
           CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+') THEN try_cast(fields[2] AS BIGINT) END AS dst,
           CASE WHEN regexp_full_match(fields[3], ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                     AND isfinite(try_cast(fields[3] AS DOUBLE))
                THEN try_cast(fields[3] AS DOUBLE) END AS weight
    FROM (SELECT *, string_split(line, chr(9)) AS fields FROM edge_lines)
), valid_lines AS (
    SELECT * FROM parsed_lines WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL
), graph_edges AS (
    SELECT least(src, dst) AS src, greatest(src, dst) AS dst, sum(weight) AS weight
    FROM valid_lines WHERE src <> dst AND weight > 0 GROUP BY 1, 2
), graph_arcs AS (
    SELECT src AS id, dst AS neighbour, weight FROM graph_edges
    UNION ALL
    SELECT dst, src, weight FROM graph_edges
), graph_nodes AS (
    SELECT id, count(*) AS degree, sum(weight) AS strength FROM graph_arcs GROUP BY id
)
