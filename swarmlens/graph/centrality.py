"""Weighted PageRank and eigenvector centrality."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.graph.messaging import Graph, aggregate_messages, repeat
from swarmlens.graph.numbering import VertexIndexer
from swarmlens.graph.walks import walk_until_converged
from swarmlens.operators.joins import attach
from swarmlens.workspace import repartition_by_keys


def pagerank(graph: Graph, damping: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """Return weighted PageRank as ``id, score``, iterating until no score's relative change exceeds ``tolerance``.

    On an undirected graph the iteration has real eigenvalues within ``damping`` of zero, so it can be accelerated
    with momentum (Golub and Varga, 1961). The error then shrinks by a factor of 0.56 per step instead of 0.85, which
    requires less than a third of the shuffles.
    """
    relaxation = _relaxation_factor(damping)
    uniform_score = 1 / max(graph.vertex_count, 1)

    def update_scores(
        inflow: np.ndarray, current: np.ndarray, previous: np.ndarray
    ) -> tuple[np.ndarray, bool]:
        base_score = (1 - damping) * uniform_score + damping * inflow
        score = previous + relaxation * (base_score - previous)
        return (
            score,
            (
                np.maximum(abs(score - current), abs(base_score - current))
                > tolerance * current
            ).any(),
        )

    return walk_until_converged(graph, uniform_score, update_scores)


def pagerank_by_group(
    edges: DataFrame, group_column: str, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute :func:`pagerank` per group, returning ``<group_column>, id, degree, strength, score``.

    Each group's graph must fit in a single task, so edges are shuffled once instead of once per iteration. Edges must
    have ``src < dst`` and positive weights. The weights of duplicate edges are summed.
    """
    relaxation = _relaxation_factor(damping)

    def compute_group_pagerank(edge_table: pa.Table) -> pa.Table:
        ids = pc.unique(
            pa.chunked_array(edge_table["src"].chunks + edge_table["dst"].chunks)
        )
        src, dst = (
            pc.index_in(edge_table[endpoint], ids).to_numpy().astype(np.int64)
            for endpoint in ("src", "dst")
        )
        weight = edge_table["weight"].to_numpy()
        vertex_count = len(ids)
        pairs = np.sort(src * vertex_count + dst)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        degree = np.bincount(
            pairs // vertex_count, minlength=vertex_count
        ) + np.bincount(pairs % vertex_count, minlength=vertex_count)
        strength = np.bincount(src, weight, vertex_count) + np.bincount(
            dst, weight, vertex_count
        )
        forward_prob = weight / strength[src]
        reverse_prob = weight / strength[dst]
        score = previous = np.full(vertex_count, 1 / vertex_count)
        has_changed = True
        while has_changed:
            inflow = np.bincount(
                dst, score[src] * forward_prob, vertex_count
            ) + np.bincount(src, score[dst] * reverse_prob, vertex_count)
            base_score = (1 - damping) / vertex_count + damping * inflow
            score, previous = previous + relaxation * (base_score - previous), score
            has_changed = (
                np.maximum(abs(score - previous), abs(base_score - previous))
                > tolerance * previous
            ).any()
        group_key = pa.repeat(edge_table[group_column][0], vertex_count)
        return pa.table(
            {
                group_column: group_key,
                "id": ids,
                "degree": degree,
                "strength": strength,
                "score": score,
            }
        )

    dtypes = dict(edges.dtypes)
    schema = f"{group_column} {dtypes[group_column]}, id {dtypes['src']}, degree bigint, strength double, score double"
    return (
        repartition_by_keys(
            edges.select(group_column, "src", "dst", "weight"), group_column
        )
        .groupBy(group_column)
        .applyInArrow(compute_group_pagerank, schema)
    )


def _relaxation_factor(damping: float) -> float:
    if not 0 <= damping < 1:
        raise ValueError(f"the damping must be at least 0 and below 1, not {damping}")
    return 2 / (1 + math.sqrt(1 - damping**2))


def eigenvector_centrality(
    edges: DataFrame, group_columns: Sequence[str], steps: int = 20
) -> DataFrame:
    """Return ``<group_columns>, node, score`` after ``steps`` power iterations, normalized to a maximum of 1 per graph.

    Each step adds the weighted scores of a node's neighbours to its own. All graphs are processed together. Since
    the update is linear, scores only need periodic normalization to prevent overflow.
    """
    indexer = VertexIndexer(edges, group_columns)
    graph = Graph(indexer.edges)

    def update_scores(state: DataFrame) -> DataFrame:
        return aggregate_messages(
            graph.send(state),
            "id",
            *group_columns,
            score="sum(if(own, score, weight * score))",
        )

    def normalize_scores(state: DataFrame) -> DataFrame:
        state_with_max = attach(
            state,
            aggregate_messages(state, *group_columns, top="max(score)"),
            group_columns,
        )
        return state_with_max.selectExpr("id", *group_columns, "score / top AS score")

    scores = repeat(
        indexer.nodes.selectExpr("id", *group_columns, "1D AS score"),
        update_scores,
        steps,
        normalize_scores,
    )
    return indexer.decode(scores.select("id", "score"))
