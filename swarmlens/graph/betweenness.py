"""Betweenness centrality from a sample of source vertices (Brandes, 2001; Brandes and Pich, 2007)."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.functions.sampling import uniform
from swarmlens.graph.messaging import (
    STEPS_PER_CHECKPOINT,
    Graph,
    chain_steps,
    aggregate_messages,
)
from swarmlens.operators.joins import join_vertex_attributes
from swarmlens.operators.ranking import with_row_number
from swarmlens.workspace import Stored, materialize, write_scratch_table

# Number of standard errors that each tolerance must cover.
_SAFETY_FACTOR = 3.5
# A search stores one row per (source, vertex) pair, so larger samples are split into batches.
_MAX_SOURCES_PER_SEARCH = 1024
# Chained steps reprocess completed levels, so chaining only helps while fixed per-step overhead dominates.
_SMALL_FRONTIER_THRESHOLD = 10_000

# Per-source dependency sums (``total``) and per-vertex dependency contributions (``id, total, squares``).
_DependencySums = tuple[DataFrame, DataFrame]


def approximate_betweenness(
    graph: Graph,
    max_error: float = 0.05,
    max_sum_error: float = 0.1,
    min_sources: int = 320,
    seed: int = 0,
) -> DataFrame:
    """Estimate the normalized betweenness centrality of each vertex, returning ``id, betweenness``.

    The initial sample has about ``min_sources`` random source vertices. Its variance determines the sample size
    needed to keep every estimate within ``max_error`` and their sum within a relative error of
    ``max_sum_error``. More sources are sampled until both tolerances are met. The required size doesn't grow
    with the graph. If the graph is no larger than the sample, every vertex is a source and the result is exact.
    """
    vertex_count = graph.vertex_count
    if vertex_count < 3:
        return graph.vertices.selectExpr("id", "0D AS betweenness")

    random_value = uniform("id", seed=seed)
    # Converts a single source's dependency on a vertex into an estimate of its normalized betweenness.
    scale = vertex_count / ((vertex_count - 1) * (vertex_count - 2))
    can_broadcast = graph.can_broadcast(8 * (graph.edges.count() + vertex_count))
    search = (
        _build_broadcast_search(graph)
        if can_broadcast
        else partial(_search_with_joins, graph)
    )
    batches: list[_DependencySums] = []
    sampled_fraction = 0.0
    target_fraction = min_sources / vertex_count
    while sampled_fraction < min(target_fraction, 1):
        batches.append(
            search(
                graph.vertices.filter(
                    (random_value >= sampled_fraction)
                    & (random_value < target_fraction)
                )
            )
        )
        sample = _Sample.of(batches, scale)
        sampled_fraction = target_fraction
        required_sources = sample.sources_needed(vertex_count, max_error, max_sum_error)
        if required_sources > sample.sources:
            target_fraction += (
                min(
                    1.25 * (required_sources - sample.sources + 1),
                    _MAX_SOURCES_PER_SEARCH,
                )
                / vertex_count
            )
    estimates = graph.vertices.join(sample.means, "id", "left")
    return estimates.selectExpr("id", "coalesce(mean, 0) AS betweenness")


@dataclass(frozen=True)
class _Sample:
    """Per-vertex means and variance statistics over the sources sampled so far."""

    sources: int
    means: DataFrame
    worst_variance: float
    relative_variance_of_sum: float

    @classmethod
    def of(cls, batches: list[_DependencySums], scale: float) -> "_Sample":
        source_sums, vertex_sums = (
            reduce(DataFrame.union, dfs) for dfs in zip(*batches)
        )
        sources, relative_variance = source_sums.selectExpr(
            "count(*)", "coalesce(try_divide(var_samp(total), pow(avg(total), 2)), 0)"
        ).first()
        moments = aggregate_messages(
            vertex_sums,
            "id",
            mean=f"sum(total) * {scale}D / {sources}",
            mean_square=f"sum(squares) * {scale**2}D / {sources}",
        )
        moments_table = write_scratch_table(
            moments, variance=F.expr("coalesce(max(mean_square - mean * mean), 0)")
        )
        return cls(
            sources,
            moments_table.rows,
            moments_table.metrics["variance"],
            relative_variance,
        )

    def sources_needed(
        self, vertex_count: int, max_error: float, max_sum_error: float
    ) -> int:
        """Return the sample size that meets both tolerances when sampling vertices without replacement."""
        scaled_variance = max(
            self.worst_variance / max_error**2,
            self.relative_variance_of_sum / max_sum_error**2,
        )
        size_with_replacement = _SAFETY_FACTOR**2 * scaled_variance
        return max(
            2,
            math.ceil(
                size_with_replacement / (1 + size_with_replacement / vertex_count)
            ),
        )


def _build_broadcast_search(graph: Graph) -> Callable[[DataFrame], _DependencySums]:
    """Build a search function for graphs that fit within the broadcast limit at 4 bytes per neighbour.

    Sources are partitioned across tasks, which sum dependencies locally to avoid one row per (source, vertex) pair.
    """
    sc = graph.edges.sparkSession.sparkContext
    vertex_count = graph.vertex_count
    vertex_index = materialize(
        with_row_number(graph.vertices.select("id"), [], ["id"]).selectExpr(
            "id", "int(position - 1) AS slot"
        )
    )
    edges = (
        join_vertex_attributes(graph.edges, vertex_index, "id")
        .select("src_slot", "dst_slot")
        .toArrow()
    )
    endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
    adjacency_broadcast = sc.broadcast(
        (np.bincount(endpoints), np.roll(endpoints, len(edges))[np.argsort(endpoints)])
    )

    def run_brandes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        degrees, neighbours = adjacency_broadcast.value
        end_offsets = np.cumsum(degrees)
        total = np.zeros(vertex_count)
        sum_squares = np.zeros(vertex_count)
        for source in (
            index for batch in batches for index in batch["slot"].to_pylist()
        ):
            path_counts = np.zeros(vertex_count)
            dependency = np.zeros(vertex_count)
            last_edge = np.empty(vertex_count, np.int64)
            path_counts[source], frontier, levels = 1, np.array([source]), []
            while len(frontier):
                counts = degrees[frontier]
                reached = neighbours[
                    np.repeat(end_offsets[frontier] - np.cumsum(counts), counts)
                    + np.arange(counts.sum())
                ]
                is_unvisited = path_counts[reached] == 0
                parents = np.repeat(frontier, counts)[is_unvisited]
                children = reached[is_unvisited]
                np.add.at(path_counts, children, path_counts[parents])
                levels.append((parents, children))
                last_edge[children] = edge_indices = np.arange(len(children))
                frontier = np.sort(children[last_edge[children] == edge_indices])
            for parents, children in reversed(levels[1:]):
                np.add.at(
                    dependency,
                    parents,
                    path_counts[parents]
                    * (1 + dependency[children])
                    / path_counts[children],
                )
            total += dependency
            sum_squares += dependency**2
            yield pa.record_batch(
                {"slot": [-1], "total": [dependency.sum()], "squares": [0.0]}
            )
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {
                "slot": nonzero_indices,
                "total": total[nonzero_indices],
                "squares": sum_squares[nonzero_indices],
            }
        )

    def search(sources: DataFrame) -> _DependencySums:
        partitioned_sources = (
            vertex_index.join(sources, "id", "left_semi")
            .select("slot")
            .repartition(sc.defaultParallelism)
        )
        sums = materialize(
            partitioned_sources.mapInArrow(
                run_brandes, "slot bigint, total double, squares double"
            )
        )
        return sums.filter("slot < 0").select("total"), sums.join(
            vertex_index, "slot"
        ).select("id", "total", "squares")

    return search


def _search_with_joins(graph: Graph, sources: DataFrame) -> _DependencySums:
    """Compute dependency sums for a graph of any size, using one join per hop."""
    dependencies = _compute_dependencies(graph, sources)
    source_sums = aggregate_messages(
        dependencies, "source", total="sum(dependency)"
    ).select("total")
    return source_sums, dependencies.selectExpr(
        "id", "dependency AS total", "dependency * dependency AS squares"
    )


def _compute_dependencies(graph: Graph, sources: DataFrame) -> DataFrame:
    """Return ``source, id, dependency``: each vertex's share of the source's shortest paths, summed over targets.

    BFS checkpoints are processed deepest first, so each step reads only a few levels. Rows with
    a dependency of 0 may be omitted, except for the source's own row.
    """
    results = []
    deeper_state = None
    for checkpoint, levels in reversed(_multi_source_bfs(graph, sources)):
        state = checkpoint.rows.filter(F.col("depth") >= levels.start).selectExpr(
            "source", "id", "depth", "paths", "0D AS dependency"
        )
        if deeper_state is not None:
            state = state.filter(F.col("depth") < levels.stop).union(
                deeper_state.filter(F.col("depth") == levels.stop)
            )
        state = graph.side_by_side(state, "source")
        for level in reversed(levels):
            if level > 0:
                state = _backpropagate_dependencies(graph, state, level)
        deeper_state = write_scratch_table(state, replaces=checkpoint).rows
        results.append(
            deeper_state.filter(
                f"depth < {levels.stop} AND (dependency > 0 OR depth = 0)"
            )
        )
    return reduce(DataFrame.union, results).select("source", "id", "dependency")


def _multi_source_bfs(graph: Graph, sources: DataFrame) -> list[tuple[Stored, range]]:
    """Run breadth-first search from all sources at once, counting the shortest ``paths`` to each vertex.

    Return a list of checkpoints, each paired with the levels it expanded. In an undirected graph an edge
    never leads back more than one level, so each checkpoint only needs the last two levels of the previous one.
    """

    def expand_frontier(state: DataFrame) -> DataFrame:
        return aggregate_messages(
            graph.send(state, "is_frontier"),
            "source",
            "id",
            depth="min(if(own, depth, depth + 1))",
            paths="coalesce(max(if(own, paths, NULL)), sum(paths))",
            is_frontier="NOT bool_or(own)",
        )

    state = sources.selectExpr(
        "id AS source", "id", "0 AS depth", "1D AS paths", "true AS is_frontier"
    )
    checkpoints: list[tuple[Stored, range]] = []
    levels = range(2)
    while levels:
        search_state = graph.side_by_side(state, "source")
        checkpoint = write_scratch_table(
            chain_steps(search_state, expand_frontier, len(levels)),
            frontier=F.count_if("is_frontier"),
        )
        checkpoints.append((checkpoint, levels))
        state = checkpoint.rows.filter(F.col("depth") >= levels[-1])
        frontier_size = checkpoint.metrics["frontier"]
        steps = (
            0
            if frontier_size == 0
            else (
                STEPS_PER_CHECKPOINT if frontier_size < _SMALL_FRONTIER_THRESHOLD else 1
            )
        )
        levels = range(levels.stop, levels.stop + steps)
    return checkpoints


def _backpropagate_dependencies(
    graph: Graph, state: DataFrame, level: int
) -> DataFrame:
    """Compute dependencies for the vertices at ``level`` from the final values at ``level + 1``."""
    aggregated_df = aggregate_messages(
        graph.send(state, f"depth = {level + 1}"),
        "source",
        "id",
        credit="sum(if(own, 0, (1 + dependency) / paths))",
        **{
            name: f"max(if(own, {name}, NULL))"
            for name in ("depth", "paths", "dependency")
        },
    )
    return aggregated_df.filter("depth IS NOT NULL").selectExpr(
        "source",
        "id",
        "depth",
        "paths",
        f"if(depth = {level}, paths * credit, dependency) AS dependency",
    )
