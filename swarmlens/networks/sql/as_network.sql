SELECT year, month, day, least(src::TEXT, dst::TEXT) AS src, greatest(src::TEXT, dst::TEXT) AS dst,
       count(*) AS weight
FROM as_pairs GROUP BY 1, 2, 3, 4, 5
