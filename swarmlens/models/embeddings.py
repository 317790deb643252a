"""Low-dimensional node embeddings in which linked nodes have high cosine similarity."""

import sys

from pyspark.sql import DataFrame

from swarmlens.functions.sampling import uniform
from swarmlens.graph.messaging import Graph, Step, aggregate_messages, repeat
from swarmlens.graph.numbering import VertexIndexer
from swarmlens.models.linear import (
    build_linear_map_exprs,
    compute_second_moments,
    whitening,
)


def compute_spectral_embedding(
    edges: DataFrame,
    dimensions: int = 16,
    iterations: int = 8,
    seed: int = 0,
    named: Step = lambda nodes: nodes,
) -> DataFrame:
    """Compute a unit-length spectral embedding for each node, returning ``node, degree, embedding``.

    Uses subspace iteration: random vectors are repeatedly averaged with their neighbours' vectors, with whitening
    in between, and converge to the leading eigenvectors of the normalised adjacency matrix. Node strengths are
    regularised (Qin and Rohe, 2013) to stop tiny components from dominating every dimension.

    If the edges use surrogate IDs, ``named`` maps a DataFrame's ``node`` column back to the original IDs.
    """
    indexer = VertexIndexer(edges)
    graph = Graph(indexer.edges)
    embedding_cols = [f"x{dim}" for dim in range(dimensions)]
    regularizer = (
        graph.vertices.selectExpr("percentile_approx(double(strength), 0.5)").first()[0]
        or 0.0
    )

    def propagate(state: DataFrame) -> DataFrame:
        own_scale = "max(if(own, scale, NULL))"
        update_exprs = {
            x: f"sum(if(own, {x}, 0)) / 2 + {own_scale} * sum(weight * scale * {x})"
            for x in embedding_cols
        }
        return aggregate_messages(
            graph.send(state), "id", scale=own_scale, **update_exprs
        )

    def decorrelate(state: DataFrame) -> DataFrame:
        moments = compute_second_moments(state, embedding_cols)
        whitened_exprs = build_linear_map_exprs(
            whitening(moments, ridge=1e-9 * moments.trace() + sys.float_info.min),
            embedding_cols,
        )
        return state.selectExpr(
            "id",
            "scale",
            *(f"{sql} AS {x}" for sql, x in zip(whitened_exprs, embedding_cols)),
        )

    random_cols = {
        x: uniform("node", seed=seed * dimensions + dim) - 0.5
        for dim, x in enumerate(embedding_cols)
    }
    initial_state = graph.vertices.join(named(indexer.nodes), "id").withColumns(
        random_cols
    )
    initial_state = initial_state.selectExpr(
        "id", f"1 / sqrt(strength + {regularizer}D) AS scale", *embedding_cols
    )
    vectors = repeat(initial_state, propagate, iterations, at_cut=decorrelate)
    unit_vectors = vectors.selectExpr(
        "*", f"sqrt({' + '.join(f'{x} * {x}' for x in embedding_cols)}) AS norm"
    ).selectExpr(
        "id", f"array({', '.join(f'{x} / norm' for x in embedding_cols)}) AS embedding"
    )
    return named(
        indexer.decode(graph.vertices.select("id", "degree").join(unit_vectors, "id"))
    )
