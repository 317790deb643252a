WITH arcs AS (
    SELECT year, month, day, src, dst FROM as_pairs UNION SELECT year, month, day, dst, src FROM as_pairs
), ends AS (
    SELECT *, count(*) OVER (PARTITION BY year, month, day, src) AS src_degree,
           count(*) OVER (PARTITION BY year, month, day, dst) AS dst_degree
    FROM arcs
)
SELECT year, month, day, count(DISTINCT src) AS nodes, count(*) // 2 AS edges, max(src_degree) AS max_degree,
       2 * edges / (nodes * (nodes - 1)) AS density,
       CASE WHEN min(src_degree) < max(src_degree) THEN corr(src_degree, dst_degree) END AS assortativity
FROM ends GROUP BY year, month, day
