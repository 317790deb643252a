"""Analysis of undirected weighted graphs, represented as one ``src, dst, weight`` row per edge."""
