WITH placed AS (
    SELECT path, weight, src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL AS is_valid,
           regexp_extract(path, 'maxtorrents([0-9]{1,9})/([0-9]{1,9})/([0-9]{1,9})(?:/([0-9]{1,9}))?/[^/]+$',
                          ['cap', 'month', 'day', 'hour']) AS folder
    FROM parsed_lines
)
SELECT folder.cap::INT AS max_torrents, folder.month::INT AS month, folder.day::INT AS day,
       coalesce(try_cast(folder.hour AS INT), -1) AS hour, count(DISTINCT path) AS files,
       count(*) FILTER (is_valid) AS edges, count(*) FILTER (NOT is_valid) AS bad_lines,
       coalesce(sum(weight) FILTER (is_valid), 0) AS total_weight
FROM placed WHERE folder.cap <> '' GROUP BY 1, 2, 3, 4
