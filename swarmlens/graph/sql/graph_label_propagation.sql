WITH RECURSIVE spread AS (
    SELECT 0 AS step, id, id AS label FROM graph_nodes
    UNION ALL
    SELECT step + 1, voter, first(label ORDER BY votes DESC, label)
    FROM (
        SELECT step, neighbour AS voter, label, count(*) AS votes
        FROM spread JOIN (SELECT id, neighbour FROM graph_arcs UNION ALL SELECT id, id FROM graph_nodes) USING (id)
        WHERE step < 10 GROUP BY ALL
    )
    GROUP BY step, voter
)
SELECT id, label, count(*) OVER (PARTITION BY label) AS members FROM spread WHERE step = 10
