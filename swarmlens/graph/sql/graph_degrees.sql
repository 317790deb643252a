SELECT v.id, v.degree, v.strength, sum((weight / v.strength) ** 2) AS concentration,
       avg(other.degree) AS neighbour_degree
FROM graph_arcs a JOIN graph_nodes v ON v.id = a.id JOIN graph_nodes other ON other.id = a.neighbour GROUP BY ALL
