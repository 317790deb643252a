SELECT least(src, dst) AS src, greatest(src, dst) AS dst, sum(weight) AS weight, count(*) AS lines,
       count(DISTINCT path) AS files
FROM valid_lines WHERE src <> dst GROUP BY 1, 2
