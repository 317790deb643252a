SELECT src, dst, weight,
       least((1 - weight / a.strength) ** (a.degree - 1), (1 - weight / b.strength) ** (b.degree - 1)) AS alpha
FROM graph_edges JOIN graph_nodes a ON a.id = src JOIN graph_nodes b ON b.id = dst WHERE alpha < 0.05
