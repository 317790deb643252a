"""Single-machine reference implementations used to verify the distributed algorithms."""

import heapq
from collections import Counter, defaultdict

import numpy as np


def adjacency(edges) -> dict:
    neighbours = defaultdict(dict)
    for src, dst, weight in edges:
        neighbours[src][dst] = neighbours[dst][src] = weight
    return dict(neighbours)


def hops_from(graph: dict, source) -> dict:
    hops, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbour in graph[vertex]:
            if neighbour not in hops:
                hops[neighbour] = hops[vertex] + 1
                queue.append(neighbour)
    return hops


def distances_from(graph: dict, source) -> dict:
    distances, heap = {}, [(0.0, source)]
    while heap:
        distance, vertex = heapq.heappop(heap)
        if vertex not in distances:
            distances[vertex] = distance
            for neighbour, weight in graph[vertex].items():
                heapq.heappush(heap, (distance + 1 / weight, neighbour))
    return distances


def components(graph: dict) -> list[tuple]:
    """Return connected components as sorted ``(vertex, smallest vertex in component, component size)`` tuples."""
    component_by_vertex = {}
    for vertex in sorted(graph):
        if vertex not in component_by_vertex:
            members = hops_from(graph, vertex)
            component_by_vertex.update(dict.fromkeys(members, (vertex, len(members))))
    return sorted(
        (vertex, *component) for vertex, component in component_by_vertex.items()
    )


def core_numbers(graph: dict) -> dict:
    degrees = {vertex: len(neighbours) for vertex, neighbours in graph.items()}
    cores, level = {}, 0
    while degrees:
        vertex = min(degrees, key=degrees.get)
        cores[vertex] = level = max(level, degrees.pop(vertex))
        for neighbour in graph[vertex].keys() & degrees.keys():
            degrees[neighbour] -= 1
    return cores


def pagerank(graph: dict, damping: float = 0.85) -> dict:
    index = {vertex: position for position, vertex in enumerate(graph)}
    coefficients = np.eye(len(graph))
    for vertex, neighbours in graph.items():
        for neighbour, weight in neighbours.items():
            coefficients[index[neighbour], index[vertex]] -= (
                damping * weight / sum(neighbours.values())
            )
    return dict(
        zip(
            graph,
            np.linalg.solve(
                coefficients, np.full(len(graph), (1 - damping) / len(graph))
            ),
        )
    )


def betweenness(graph: dict) -> dict:
    totals = dict.fromkeys(graph, 0.0)
    for source in graph:
        hops = hops_from(graph, source)
        parents = {
            vertex: [
                neighbour
                for neighbour in graph[vertex]
                if hops[neighbour] < hops[vertex]
            ]
            for vertex in hops
        }
        path_counts, dependency = {}, Counter()
        for vertex in hops:
            path_counts[vertex] = (
                sum(path_counts[parent] for parent in parents[vertex]) or 1
            )
        for vertex in reversed(hops):
            for parent in parents[vertex]:
                dependency[parent] += (
                    path_counts[parent] / path_counts[vertex] * (1 + dependency[vertex])
                )
            if vertex != source:
                totals[vertex] += dependency[vertex]
    return {
        vertex: total / ((len(graph) - 1) * (len(graph) - 2))
        for vertex, total in totals.items()
    }


def spanning_forest(edges) -> list[tuple]:
    trees, forest = {}, []
    for src, dst, weight in sorted(
        edges, key=lambda edge: (-edge[2], edge[0], edge[1])
    ):
        smaller_tree, larger_tree = sorted(
            (trees.setdefault(src, {src}), trees.setdefault(dst, {dst})), key=len
        )
        if smaller_tree is not larger_tree:
            larger_tree |= smaller_tree
            trees.update(dict.fromkeys(smaller_tree, larger_tree))
            forest.append((src, dst, weight))
    return sorted(forest)


def modularity(edges, community: dict) -> float:
    total_weight = sum(weight for _, _, weight in edges)
    volumes = Counter()
    for src, dst, weight in edges:
        volumes[community[src]] += weight
        volumes[community[dst]] += weight
    internal_weight = sum(
        weight for src, dst, weight in edges if community[src] == community[dst]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def louvain(edges) -> dict:
    labels = {vertex: vertex for edge in edges for vertex in edge[:2]}
    total_volume = 2 * sum(weight for _, _, weight in edges)
    while True:
        graph = defaultdict(Counter)
        for src, dst, weight in edges:
            graph[labels[src]][labels[dst]] += weight
            graph[labels[dst]][labels[src]] += weight
        community = {vertex: vertex for vertex in graph}
        volumes = {vertex: graph[vertex].total() for vertex in graph}
        previous_community = None
        while community != previous_community:
            previous_community = dict(community)
            for vertex in sorted(graph):
                strength, community_weights = graph[vertex].total(), Counter(
                    {community[vertex]: 1e-9}
                )
                for neighbour, weight in graph[vertex].items():
                    community_weights[community[neighbour]] += weight * (
                        neighbour != vertex
                    )
                volumes[community[vertex]] -= strength
                community[vertex] = max(
                    community_weights,
                    key=lambda candidate: community_weights[candidate]
                    - strength * volumes[candidate] / total_volume,
                )
                volumes[community[vertex]] += strength
        if len(set(community.values())) == len(community):
            return labels
        labels = {vertex: community[label] for vertex, label in labels.items()}


def area_under_curve(positives, negatives) -> float:
    """Return ROC AUC: the probability that a random positive outscores a random negative, counting ties as half."""
    negatives = np.sort(negatives)
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)
