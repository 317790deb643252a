"""Shortest paths from selected source vertices, and approximate closeness centrality using HyperLogLog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.graph.messaging import Graph, aggregate_messages, iterate_until_converged

_SKETCH_HEADER_BYTES = 40


def get_top_hubs(graph: Graph, count: int) -> DataFrame:
    """Return the ``id`` of the ``count`` highest-degree vertices. Ties go to the smaller id."""
    return graph.vertices.orderBy(F.desc("degree"), "id").limit(count).select("id")


def shortest_paths(graph: Graph, sources: DataFrame) -> DataFrame:
    """Return ``source, id, hops, distance`` for every vertex reachable from each of the ``sources``.

    ``hops`` is the minimum number of edges on a path. ``distance`` is the minimum sum of 1/weight, which favours
    high-weight edges and may follow a different path. Only vertices updated in the last step message their neighbours.
    """

    def step(state: DataFrame) -> DataFrame:
        relaxed = aggregate_messages(
            graph.send(state, "changed"),
            "source",
            "id",
            hops="min(if(own, hops, hops + 1))",
            distance="min(if(own, distance, distance + 1 / weight))",
            old_hops="min(if(own, hops, NULL))",
            old_distance="min(if(own, distance, NULL))",
        )
        changed_sql = (
            "coalesce(hops < old_hops OR distance < old_distance, true) AS changed"
        )
        return relaxed.selectExpr("source", "id", "hops", "distance", changed_sql)

    initial_state = sources.selectExpr(
        "id AS source", "id", "0 AS hops", "0D AS distance", "true AS changed"
    )
    return iterate_until_converged(initial_state, step)


def approximate_closeness(graph: Graph, precision: int = 9) -> DataFrame:
    """Estimate ``harmonic`` closeness and the vertex counts within 2 and 4 hops (``within_2``, ``within_4``).

    Implements HyperBall (Boldi and Vigna, 2013). Each vertex keeps a HyperLogLog sketch of the vertices within
    the current radius, and extends the radius by merging its neighbours' sketches until no sketch changes. A sketch
    takes ``2 ** precision`` bytes regardless of cardinality; its standard error is 4.6% at the default precision.
    """

    def build_registers_sql(sketch_column: str) -> str:
        # A sparse sketch holds an unordered list instead of registers, but its estimate then reflects every new vertex.
        has_registers = (
            f"length({sketch_column}) = {_SKETCH_HEADER_BYTES + 2**precision}"
        )
        return f"if({has_registers}, substr({sketch_column}, {_SKETCH_HEADER_BYTES + 1}), NULL)"

    def step(state: DataFrame) -> DataFrame:
        state_columns = ("radius", "size", "within_2", "within_4", "harmonic")
        merged = aggregate_messages(
            graph.send(state, "changed"),
            "id",
            ball="hll_union_agg(ball)",
            old_ball="hll_union_agg(if(own, ball, NULL))",
            **{name: f"max(if(own, {name}, NULL))" for name in state_columns},
        )
        return merged.selectExpr(
            "*", "greatest(size, hll_sketch_estimate(ball)) AS grown"
        ).selectExpr(
            "id",
            "ball",
            "radius + 1 AS radius",
            "grown AS size",
            "if(radius < 2, grown, within_2) AS within_2",
            "if(radius < 4, grown, within_4) AS within_4",
            "harmonic + (grown - size) / (radius + 1) AS harmonic",
            f"grown > size OR NOT {build_registers_sql('ball')} <=> {build_registers_sql('old_ball')} AS changed",
        )

    initial_state = aggregate_messages(
        graph.vertices, "id", ball=f"hll_sketch_agg(xxhash64(id), {precision})"
    ).selectExpr(
        "*",
        "0 AS radius",
        "1D AS size",
        "1D AS within_2",
        "1D AS within_4",
        "0D AS harmonic",
        "true AS changed",
    )
    return iterate_until_converged(initial_state, step).select(
        "id", "within_2", "within_4", "harmonic"
    )
