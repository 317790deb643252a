WITH weaker_ends AS (
    SELECT least(a.degree, b.degree) AS degree
    FROM graph_edges JOIN graph_nodes a ON a.id = src JOIN graph_nodes b ON b.id = dst
), clubs AS (
    SELECT degree, vertices,
           (SELECT count(*) FROM graph_nodes n WHERE n.degree >= d.degree) AS club_vertices,
           (SELECT count(*) FROM weaker_ends e WHERE e.degree >= d.degree) AS club_edges
    FROM (SELECT degree, count(*) AS vertices FROM graph_nodes GROUP BY degree) d
)
SELECT *, 2 * club_edges / nullif(club_vertices * (club_vertices - 1), 0) AS club_density FROM clubs
