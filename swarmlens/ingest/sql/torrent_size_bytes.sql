SELECT info_hash, sum(bytes) AS size_bytes, count(*) AS versions,
       count(*) FILTER (size_unit IS NULL OR size_unit NOT IN ('KB', 'MB', 'GB')) AS other_units,
       count(*) FILTER (torrent_size IS NULL) AS null_sizes
FROM catalog_entries GROUP BY info_hash
