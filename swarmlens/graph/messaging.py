"""Join-based message passing: vertices send their state along the edges and aggregate incoming messages."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.operators.joins import join_vertex_attributes, prevent_broadcast
from swarmlens.operators.pairs import symmetrize_edges
from swarmlens.workspace import (
    Stored,
    materialize,
    write_scratch_table,
    default_partition_count,
)

Step = Callable[[DataFrame], DataFrame]

# Number of steps chained into one query plan between checkpoints. A longer interval writes less often,
# but recomputes more when an executor is lost and runs more redundant steps after convergence.
STEPS_PER_CHECKPOINT = 4

# Edges are broadcast for graphs up to this measured size. Larger graphs use a shuffle join.
BROADCAST_BYTES = 64 * 2**20


class Graph:
    """A graph materialized for iterative algorithms. Vertex ids may be of any orderable Spark type.

    Only edges with a positive weight are kept, since the traffic networks also list pairs with no traffic.
    """

    def __init__(self, edges: DataFrame, broadcast_bytes: int = BROADCAST_BYTES):
        self.edges = materialize(
            edges.select("src", "dst", "weight").filter("weight > 0")
        )
        self._broadcast_bytes = broadcast_bytes

    @property
    def arcs(self) -> DataFrame:
        """Both directions of each edge, as ``id, neighbour, weight``."""
        return symmetrize_edges(self.edges, "id", "neighbour")

    @property
    def vertices(self) -> DataFrame:
        """The vertices as ``id, degree, strength``, where ``strength`` is the sum of incident edge weights."""
        return self._vertices.rows

    @property
    def vertex_count(self) -> int:
        return self._vertices.metrics["count"]

    def can_broadcast(self, size_bytes: int) -> bool:
        """Return whether ``size_bytes`` is within this graph's broadcast threshold."""
        return size_bytes <= self._broadcast_bytes

    def among(self, vertices: DataFrame) -> "Graph":
        """Return the subgraph induced by the ``id`` column of ``vertices``."""
        return Graph(
            join_vertex_attributes(self.edges, vertices.select("id"), "id"),
            self._broadcast_bytes,
        )

    def send(self, state: DataFrame, active: str = "true") -> DataFrame:
        """Send each row of ``state`` to its own vertex and, where ``active`` is true, to its neighbours.

        In the result, ``id`` is the receiver, ``weight`` is the edge weight, and ``own`` marks self-messages.
        Self-messages let a step reference ``state`` only once, so the query plan grows linearly with the number
        of chained steps. They also make the join key differ from every grouping key, which allows adaptive
        query execution to split the edges of a high-degree vertex across many tasks.
        """
        messages = state.selectExpr(
            "*", f"explode(if({active}, array(true, false), array(true))) AS own"
        )
        payload_columns = [name for name in state.columns if name != "id"]
        routes = (
            F.broadcast(self._routes.rows)
            if self._is_small
            else prevent_broadcast(self._routes.rows)
        )
        return messages.join(routes, ["id", "own"]).selectExpr(
            "neighbour AS id", "own", "weight", *payload_columns
        )

    def side_by_side(self, state: DataFrame, search_column: str) -> DataFrame:
        """Repartition independent searches by ``search_column`` if the graph is broadcast, so steps need no shuffle."""
        return (
            state.repartition(
                default_partition_count(state.sparkSession), search_column
            )
            if self._is_small
            else state
        )

    @property
    def _is_small(self) -> bool:
        return self.can_broadcast(self._routes.metrics["bytes"] or 0)

    @cached_property
    def _vertices(self) -> Stored:
        totals = self.arcs.groupBy("id").agg(
            F.count("*").alias("degree"), F.sum("weight").alias("strength")
        )
        return write_scratch_table(totals, count=F.count("*"))

    @cached_property
    def _routes(self) -> Stored:
        self_loops = self.vertices.selectExpr(
            "id", "id AS neighbour", "0 AS weight", "true AS own"
        )
        routes = self.arcs.withColumn("own", F.lit(False)).unionByName(self_loops)
        return write_scratch_table(
            routes, bytes=F.expr("sum(64 + 3 * octet_length(string(id)))")
        )


def aggregate_messages(
    messages: DataFrame, /, *keys: str, **aggregates: str
) -> DataFrame:
    """Group messages by ``keys`` and evaluate the named SQL ``aggregates``."""
    return messages.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def chain_steps(state: DataFrame, step: Step, num_steps: int) -> DataFrame:
    """Chain ``num_steps`` applications of ``step`` into one lazy query plan."""
    for _ in range(num_steps):
        state = step(state)
    return state


def repeat(
    state: DataFrame, step: Step, num_steps: int, at_cut: Step = lambda state: state
) -> DataFrame:
    """Apply ``step`` exactly ``num_steps`` times, applying ``at_cut`` to the state after each checkpoint."""
    checkpoint = None
    for completed_steps in range(0, num_steps, STEPS_PER_CHECKPOINT):
        checkpoint = write_scratch_table(
            chain_steps(
                state, step, min(STEPS_PER_CHECKPOINT, num_steps - completed_steps)
            ),
            replaces=checkpoint,
        )
        state = at_cut(checkpoint.rows)
    return state


def iterate_until_converged(state: DataFrame, step: Step) -> DataFrame:
    """Apply ``step`` until its ``changed`` column is false in every row, with no iteration limit."""
    checkpoint = None
    while checkpoint is None or checkpoint.metrics["changes"]:
        checkpoint = write_scratch_table(
            chain_steps(state, step, STEPS_PER_CHECKPOINT),
            replaces=checkpoint,
            changes=F.count_if("changed"),
        )
        state = checkpoint.rows
    return state.drop("changed")
