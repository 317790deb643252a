WITH flows AS (
    SELECT year, month, day, src, dst, sum(weight) AS gib FROM as_pair_traffic GROUP BY ALL HAVING gib > 0
), ranked AS (
    SELECT *, row_number() OVER heaviest_first AS position,
           sum(gib) OVER heaviest_first / sum(gib) OVER (PARTITION BY year, month, day) AS carried
    FROM flows WINDOW heaviest_first AS (PARTITION BY year, month, day ORDER BY gib DESC, src, dst)
)
SELECT year, month, day, count(*) AS links, sum(gib) AS total_weight,
       min(position) FILTER (carried >= 0.5 - 1e-12) AS links_for_half,
       min(position) FILTER (carried >= 0.9 - 1e-12) AS links_for_90,
       (links + 1 - 2 * sum(position * gib) / total_weight) / links AS gini
FROM ranked GROUP BY year, month, day
