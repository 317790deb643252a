SELECT id, 1 AS attr, count(*) FILTER (outgoing) AS out_edges, count(*) FILTER (NOT outgoing) AS in_edges
FROM (SELECT src AS id, true AS outgoing FROM valid_lines UNION ALL SELECT dst, false FROM valid_lines)
GROUP BY id
