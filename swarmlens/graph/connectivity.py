"""Connected components and spanning forests using Boruvka-style graph contraction.

Every vertex selects one neighbour as its parent, and each resulting tree is contracted into one vertex. This at
least halves the vertex count, so the number of iterations is logarithmic even for a path graph.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.graph.messaging import (
    STEPS_PER_CHECKPOINT,
    chain_steps,
    aggregate_messages,
)
from swarmlens.operators.joins import attach, join_vertex_attributes
from swarmlens.operators.pairs import symmetrize_edges
from swarmlens.workspace import materialize, write_scratch_table


def connected_components(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``<by>, id, component, component_size``, labelling each component with its smallest vertex id."""
    remaining = write_scratch_table(
        edges.filter("src <> dst").select(*by, "src", "dst")
    )
    root_mappings = []
    while not root_mappings or remaining.metrics["count"]:
        arcs = symmetrize_edges(remaining.rows, "id", "neighbour")
        # With the smallest neighbour as parent, ids decrease every two hops, so a tree's root is its smallest id.
        root_mappings.append(
            _find_roots(aggregate_messages(arcs, *by, "id", pick="min(neighbour)"), by)
        )
        contracted = _contract_edges(remaining.rows, root_mappings[-1], by).distinct()
        remaining = write_scratch_table(
            contracted, replaces=remaining, count=F.count("*")
        )

    # Compose the mappings in reverse order so that only the final join has a row for every vertex.
    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        roots = _jump_pointers(roots, by, mapping)
    roots = materialize(roots)
    sizes = aggregate_messages(roots, *by, "root", component_size="count(*)")
    return attach(roots, sizes, [*by, "root"]).selectExpr(
        *by, "id", "root AS component", "component_size"
    )


def maximum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the maximum spanning forest as ``src, dst, weight``. Ties go to the smaller ``(src, dst)`` pair."""
    edge_sql = "named_struct('lightness', -weight, 'src', src, 'dst', dst) AS edge"
    remaining = write_scratch_table(
        edges.filter("src <> dst").selectExpr("src", "dst", edge_sql)
    )
    selected_edges = []
    while not selected_edges or remaining.metrics["count"]:
        arcs = symmetrize_edges(remaining.rows, "id", "neighbour")
        selected_edges.append(
            materialize(
                aggregate_messages(
                    arcs, "id", pick="min_by(neighbour, edge)", edge="min(edge)"
                )
            )
        )
        contracted = _contract_edges(
            remaining.rows, _find_roots(selected_edges[-1], ()), ()
        )
        remaining = write_scratch_table(
            aggregate_messages(contracted, "src", "dst", edge="min(edge)"),
            remaining,
            count=F.count("*"),
        )
    forest = reduce(DataFrame.union, selected_edges)
    return forest.selectExpr(
        "edge.src", "edge.dst", "-edge.lightness AS weight"
    ).distinct()


def _find_roots(parents: DataFrame, by: Sequence[str]) -> DataFrame:
    """Resolve the parent pointers ``<by>, id, pick`` to ``<by>, id, root`` by pointer jumping.

    Each tree ends in two vertices that point to each other; the smaller is its root. In each iteration, every vertex
    follows several pointers and keeps the last one, so the remaining path length shrinks geometrically.
    """
    parents = parents.select(*by, "id", "pick")
    with_grandparents = attach(
        parents, parents.toDF(*by, "pick", "answer"), [*by, "pick"]
    )
    pointers = write_scratch_table(
        with_grandparents.selectExpr(
            *by, "id", "if(answer = id, least(id, pick), pick) AS root"
        )
    )
    while pointers.metrics.get("changes", True):
        step = partial(_jump_pointers, pointers.rows, by)
        pointers = write_scratch_table(
            chain_steps(pointers.rows, step, STEPS_PER_CHECKPOINT),
            pointers,
            changes=F.count_if("changed"),
        )
    return pointers.rows.drop("changed")


def _jump_pointers(
    pointers: DataFrame, by: Sequence[str], state: DataFrame
) -> DataFrame:
    """Replace each ``root`` in ``state`` with its own root from ``pointers``, if it has one."""
    joined = attach(
        state,
        pointers.selectExpr(*by, "id AS root", "root AS beyond"),
        [*by, "root"],
        "left",
    )
    return joined.selectExpr(
        *by, "id", "coalesce(beyond, root) AS root", "beyond <> root AS changed"
    )


def _contract_edges(edges: DataFrame, roots: DataFrame, by: Sequence[str]) -> DataFrame:
    """Replace both endpoints of each edge with their roots and drop the resulting self-loops."""
    root_columns = ["src_root", "dst_root"]
    cross_edges = join_vertex_attributes(edges, roots, "id", by).filter(
        "src_root <> dst_root"
    )
    return cross_edges.withColumns(
        {"src": F.least(*root_columns), "dst": F.greatest(*root_columns)}
    ).drop(*root_columns)
