"""Community detection with label propagation and the Louvain method."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swarmlens.functions.sampling import uniform
from swarmlens.graph.messaging import Graph, aggregate_messages, repeat
from swarmlens.graph.numbering import VertexIndexer
from swarmlens.operators.joins import attach
from swarmlens.operators.pairs import symmetrize_edges
from swarmlens.workspace import repartition_by_keys, materialize, write_scratch_table

# Moving all vertices at once would make neighbours swap communities indefinitely, so each iteration moves a random
# subset, reduced after an iteration without progress. Non-conflicting moves always increase modularity, so every
# level converges.
_MOVE_PROBABILITY = 0.7
_REDUCED_MOVE_PROBABILITY = 0.3
# A level is coarsened once its remaining potential gain falls below this multiple of the tolerance.
_LEVEL_SLACK = 3
# The adjacency list of a high-degree vertex is split across several rows.
_LINKS_PER_ROW = 1024
_EXPLODE_LINKS_SQL = "inline(arrays_zip(neighbours, weights))"


def label_propagation(graph: Graph, steps: int = 10) -> DataFrame:
    """Return ``id, label, members`` after ``steps`` iterations of label propagation.

    Each vertex adopts the most frequent label among itself and its neighbours. Edge weights are ignored, and
    ties go to the smallest label.
    """

    def step(state: DataFrame) -> DataFrame:
        votes = aggregate_messages(graph.send(state), "id", "label", votes="count(*)")
        return aggregate_messages(votes, "id", label="min(struct(-votes, label)).label")

    labels = repeat(graph.vertices.selectExpr("id", "id AS label"), step, steps)
    sizes = aggregate_messages(labels, "label", members="count(*)")
    return attach(labels, sizes, ["label"]).select("id", "label", "members")


def louvain(
    edges: DataFrame, by: Sequence[str] = (), tolerance: float = 0.01, seed: int = 0
) -> DataFrame:
    """Detect high-modularity communities in each graph and return ``<by>, node, community, members``.

    Implements the Louvain method (Blondel et al., 2008) with parallel moves. Vertices move to the neighbouring
    community with the highest modularity gain, then each community is contracted into one vertex of the next level.
    This repeats until a level's initial potential gain is below ``tolerance``. A level ends when its remaining
    potential gain is below three times ``tolerance``. A final refinement phase on the original vertices corrects
    premature merges. Each community is labelled with its smallest node.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    indexer = VertexIndexer(edges.filter("weight > 0"), by, repeatable=True)
    links = original_links = _build_first_level(indexer, by)
    assignment = indexer.nodes.selectExpr("id", "id AS community")
    for level in count():
        singletons = _vertices(links).withColumn("community", F.col("id"))
        communities, initial_gain = _optimize_modularity(
            links, singletons, tolerance, f"{seed}/{level}"
        )
        assignment = _relabel(assignment, communities, "community")
        if initial_gain < tolerance:
            break
        links = _build_next_level(links, communities)
    refined, _ = _optimize_modularity(
        original_links,
        _vertices(original_links).join(assignment, "id"),
        tolerance,
        f"{seed}/last",
    )

    members = indexer.decode(refined)
    labels = aggregate_messages(
        members, "community", name="min(node)", members="count(*)"
    )
    return attach(members, labels, ["community"]).selectExpr(
        *by, "node", "name AS community", "members"
    )


def _build_first_level(indexer: VertexIndexer, by: Sequence[str]) -> DataFrame:
    """Build the initial adjacency lists from both directions of each edge, plus a self-loop per vertex.

    The self-loops hold the intra-community weight at later levels. Each row includes the ``total`` strength
    of its graph.
    """
    self_loops = indexer.nodes.selectExpr("id", "id AS neighbour", "0D AS weight")
    arcs = symmetrize_edges(indexer.edges, "id", "neighbour").union(self_loops)
    graph_keys = indexer.nodes.select("id", F.struct(F.lit(0), *by).alias("graph"))
    links = write_scratch_table(
        attach(_to_adjacency_lists(repartition_by_keys(arcs, "id")), graph_keys, ["id"])
    )
    totals = materialize(
        aggregate_messages(
            links.rows.filter("part = 0"), "graph", total="sum(strength)"
        )
    )
    return write_scratch_table(
        attach(links.rows, totals, ["graph"]).drop("graph"), replaces=links
    ).rows


def _build_next_level(links: DataFrame, communities: DataFrame) -> DataFrame:
    """Contract each community into one vertex and return the adjacency lists of the coarsened graph."""
    arcs = _relabel(links, communities, "id").selectExpr(
        "id", "total", f"{_EXPLODE_LINKS_SQL} AS (neighbour, weight)"
    )
    merged = aggregate_messages(
        _relabel(arcs, communities, "neighbour"),
        "id",
        "neighbour",
        "total",
        weight="sum(weight)",
    )
    return materialize(_to_adjacency_lists(merged, "total"))


def _to_adjacency_lists(arcs: DataFrame, *constants: str) -> DataFrame:
    """Group arcs into ``id, part, strength, neighbours, weights``, so a shuffle costs only a few bytes per arc."""
    vertex_window = Window.partitionBy("id")
    chunk_index = F.floor(
        (F.row_number().over(vertex_window.orderBy("neighbour")) - 1) / _LINKS_PER_ROW
    )
    return (
        arcs.withColumns(
            {"part": chunk_index, "strength": F.sum("weight").over(vertex_window)}
        )
        .groupBy("id", "part", "strength", *constants)
        .agg(F.collect_list(F.struct("neighbour", "weight")).alias("links"))
        .selectExpr(
            "id",
            "part",
            "strength",
            *constants,
            "links.neighbour AS neighbours",
            "links.weight AS weights",
        )
    )


def _vertices(links: DataFrame) -> DataFrame:
    return links.filter("part = 0").select("id", "strength")


def _optimize_modularity(
    links: DataFrame, start: DataFrame, tolerance: float, seed_prefix: str
) -> tuple[DataFrame, float]:
    """Run the local moving phase from ``start``. Return ``id, community`` and the first iteration's potential gain."""
    state = write_scratch_table(start)
    gains: list[float] = []
    while not gains or gains[-1] >= _LEVEL_SLACK * tolerance:
        is_stalled = len(gains) > 1 and gains[-1] >= gains[-2]
        may_move = uniform("id", F.lit(f"{seed_prefix}/{len(gains)}")) < (
            _REDUCED_MOVE_PROBABILITY if is_stalled else _MOVE_PROBABILITY
        )
        community = F.when(may_move, F.col("best")).otherwise(F.col("home"))
        next_state = _best_moves(links, state.rows).select(
            "id", community.alias("community"), "strength", "gain"
        )
        state = write_scratch_table(next_state, replaces=state, gain=F.sum("gain"))
        gains.append(state.metrics["gain"] or 0.0)
    return state.rows.select("id", "community"), gains[0]


def _best_moves(links: DataFrame, state: DataFrame) -> DataFrame:
    """Return each vertex's current (``home``) and ``best`` community, and the modularity ``gain`` if only it moves.

    Each vertex sends its community together with that community's volume to all neighbours, so an iteration
    needs only one edge-level shuffle.
    """
    memberships = attach(
        state.select("id", "community"),
        aggregate_messages(state, "community", volume="sum(strength)"),
        ["community"],
    )
    arcs = attach(links, memberships, ["id"]).selectExpr(
        "*", f"{_EXPLODE_LINKS_SQL} AS (neighbour, weight)"
    )
    messages = arcs.selectExpr(
        "neighbour AS id",
        "community",
        "volume",
        "weight",
        "if(id = neighbour, struct(strength, total), NULL) AS own",
    )
    candidates = aggregate_messages(
        repartition_by_keys(messages, "id", growth=2),
        "id",
        "community",
        ties="sum(if(own IS NULL, weight, 0))",
        is_home="bool_or(own IS NOT NULL)",
        volume="max(volume)",
        strength="max(own.strength)",
        total="max(own.total)",
    )
    vertex_columns = {
        name: F.max(name).over(Window.partitionBy("id"))
        for name in ("strength", "total")
    }
    scored = candidates.withColumns(vertex_columns).selectExpr(
        "*", "ties - strength * (volume - if(is_home, strength, 0)) / total AS surplus"
    )
    # A small offset breaks ties deterministically: current community first, then by hash.
    tie_break = "1e-9 * strength * if(is_home, 1, hash(community) / 4e9)"
    return aggregate_messages(
        scored,
        "id",
        best=f"max_by(community, surplus + {tie_break})",
        home="max(if(is_home, community, NULL))",
        gain="2 * (max(surplus) - max(if(is_home, surplus, NULL))) / max(total)",
        strength="max(strength)",
    )


def _relabel(rows: DataFrame, communities: DataFrame, column: str) -> DataFrame:
    """Replace each vertex id in ``column`` with its community id."""
    joined = attach(rows, communities.toDF(column, "_community"), [column])
    return joined.drop(column).withColumnRenamed("_community", column)
