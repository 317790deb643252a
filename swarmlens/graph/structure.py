"""Structural graph metrics: degrees, rich-club coefficients, triangle counts and k-core numbers."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swarmlens.graph.messaging import (
    STEPS_PER_CHECKPOINT,
    Graph,
    chain_steps,
    aggregate_messages,
)
from swarmlens.operators.joins import attach, join_vertex_attributes
from swarmlens.workspace import materialize, write_scratch_table

# Prune a graph to its unconverged vertices only if that reduces the edge count by at least this factor.
_MIN_SHRINK_FACTOR = 4


def degree_profile(graph: Graph) -> DataFrame:
    """Return ``id, degree, strength, concentration, neighbour_degree`` for each vertex.

    ``concentration`` is the Herfindahl index of a vertex's edge weights: 1 if a single edge has all the weight.
    ``neighbour_degree`` is the mean degree of its neighbours.
    """
    arcs = attach(graph.arcs, graph.vertices, ["id"])
    neighbours = graph.vertices.selectExpr(
        "id AS neighbour", "degree AS neighbour_degree"
    )
    return aggregate_messages(
        attach(arcs, neighbours, ["neighbour"]),
        "id",
        "degree",
        "strength",
        concentration="sum(pow(weight / strength, 2))",
        neighbour_degree="avg(neighbour_degree)",
    )


def rich_club(graph: Graph) -> DataFrame:
    """For each degree k, return its vertex count and the size and density of the rich club (degree >= k)."""
    edges = join_vertex_attributes(
        graph.edges, graph.vertices.select("id", "degree"), "id"
    )
    entries = graph.vertices.selectExpr("degree", "true AS is_vertex").union(
        edges.selectExpr("least(src_degree, dst_degree)", "false")
    )
    histogram = aggregate_messages(
        entries,
        "degree",
        vertices="count_if(is_vertex)",
        edges="count_if(NOT is_vertex)",
    )
    # A graph with m edges has fewer than 2 * sqrt(m) distinct degrees, so this unpartitioned window stays small.
    degree_window = Window.orderBy(F.desc("degree"))
    clubs = histogram.select(
        "degree",
        "vertices",
        F.sum("vertices").over(degree_window).alias("club_vertices"),
        F.sum("edges").over(degree_window).alias("club_edges"),
    )
    density = F.expr(
        "try_divide(2 * club_edges, double(club_vertices) * (club_vertices - 1))"
    )
    return clubs.withColumn("club_density", density)


def triangles(graph: Graph) -> DataFrame:
    """Return triangle counts and local clustering coefficients as ``id, degree, triangles, clustering``.

    Each edge is oriented from its lower-degree endpoint to the other. This bounds the out-degree by sqrt(2m)
    and leaves hubs with very few outgoing edges, so the adjacency lists being intersected stay short.
    """
    is_ascending = "(src_degree < dst_degree OR src_degree = dst_degree AND src < dst)"
    edges = join_vertex_attributes(
        graph.edges, graph.vertices.select("id", "degree"), "id"
    )
    oriented_edges = materialize(
        edges.selectExpr(
            f"if({is_ascending}, src, dst) AS src",
            f"if({is_ascending}, dst, src) AS dst",
        )
    )
    adjacency_lists = materialize(
        oriented_edges.groupBy(F.col("src").alias("id")).agg(
            F.collect_list("dst").alias("above")
        )
    )
    common_neighbours = join_vertex_attributes(
        oriented_edges, adjacency_lists, "id"
    ).selectExpr("src", "dst", "array_intersect(src_above, dst_above) AS apexes")
    # Both endpoints count all triangles found for an edge at once; each common neighbour counts one.
    triangle_vertices = common_neighbours.selectExpr(
        "size(apexes) AS found",
        "posexplode(concat(array(src, dst), apexes)) AS (place, id)",
    )
    counts = aggregate_messages(
        triangle_vertices, "id", triangles="sum(if(place < 2, found, 1))"
    )
    return (
        graph.vertices.join(counts, "id", "left")
        .fillna(0, ["triangles"])
        .withColumn(
            "clustering",
            F.expr(
                "if(degree > 1, 2 * triangles / (double(degree) * (degree - 1)), 0)"
            ),
        )
        .drop("strength")
    )


def core_numbers(graph: Graph) -> DataFrame:
    """Return ``id, degree, core``, where ``core`` is the largest k for which the vertex is in the k-core.

    Estimates start at the degree and decrease to the h-index of the neighbours' estimates until convergence
    (Lü et al., Nature Communications 2016). Unlike peeling, this processes all values of k at once.

    Each vertex keeps a histogram of its neighbours' estimates, so only vertices whose estimate decreased send
    updates. An update can't affect vertices whose estimate exceeds the sender's previous one. Those vertices have
    converged and are pruned, so the long tail of iterations runs without the dense part of the graph.
    """
    state = _init_core_estimates(graph)
    converged = []
    checkpoint = None
    while True:
        checkpoint = write_scratch_table(
            chain_steps(
                state, partial(_update_core_estimates, graph), STEPS_PER_CHECKPOINT
            ),
            replaces=checkpoint,
            ceiling=F.max(F.when(F.col("changed"), F.col("previous"))),
            arcs=F.sum("degree"),
        )
        state = checkpoint.rows
        if checkpoint.metrics["ceiling"] is None:
            return reduce(
                DataFrame.union, converged, state.select("id", "degree", "core")
            )
        unconverged = state.filter(F.col("core") <= checkpoint.metrics["ceiling"])
        if (
            _MIN_SHRINK_FACTOR * unconverged.select(F.sum("degree")).first()[0]
            <= checkpoint.metrics["arcs"]
        ):
            graph = graph.among(unconverged)
            converged.append(
                materialize(
                    state.join(graph.vertices, "id", "left_anti").select(
                        "id", "degree", "core"
                    )
                )
            )
            state = state.join(graph.vertices, "id", "left_semi")


def _init_core_estimates(graph: Graph) -> DataFrame:
    """Initialize each estimate to the degree, marked as changed from infinity so it is sent to the neighbours."""
    infinity = f"{2**63 - 1}L"
    histogram_sql = (
        f"array(named_struct('estimate', {infinity}, 'neighbours', degree)) AS votes"
    )
    return graph.vertices.selectExpr(
        "id",
        "degree AS core",
        f"{infinity} AS previous",
        histogram_sql,
        "true AS changed",
    )


def _update_core_estimates(graph: Graph, state: DataFrame) -> DataFrame:
    """Apply deltas from changed neighbours to each vertex's histogram and recompute its h-index.

    Even a hub's histogram has fewer than 2 * sqrt(m) distinct estimates.
    """
    deltas_sql = "array(struct(previous AS estimate, -1L AS neighbours), struct(core AS estimate, 1L AS neighbours))"
    messages = graph.send(state, "changed").selectExpr(
        "id", "own", "core", f"inline(if(own, votes, {deltas_sql}))"
    )
    histogram = aggregate_messages(
        messages,
        "id",
        "estimate",
        neighbours="sum(neighbours)",
        previous="max(if(own, core, NULL))",
    )
    cumulative_count_sql = (
        "sum(neighbours) OVER (PARTITION BY id ORDER BY estimate DESC) AS at_least"
    )
    estimates = aggregate_messages(
        histogram.selectExpr("*", cumulative_count_sql),
        "id",
        degree="sum(neighbours)",
        core="max(least(estimate, at_least))",
        previous="max(previous)",
        votes="collect_list(struct(estimate, neighbours)) FILTER (WHERE neighbours > 0)",
    )
    return estimates.selectExpr("*", "core < previous AS changed")
