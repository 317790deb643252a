"""Integer ids for nodes, so that iterative algorithms shuffle 8 bytes per id rather than a date and a hash."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.operators.joins import join_vertex_attributes
from swarmlens.operators.ranking import with_row_number
from swarmlens.workspace import materialize


class VertexIndexer:
    """Assigns integer ids to the nodes of one graph, or of one graph per value of the ``by`` columns.

    A node that occurs in several graphs gets a different id in each, so the graphs form a disjoint union that
    an algorithm can process in a single run. The ids depend on the partitioning unless ``repeatable`` is set,
    which requires a sort. They are always materialized, so task retries can't change them.
    """

    def __init__(
        self, edges: DataFrame, by: Sequence[str] = (), *, repeatable: bool = False
    ):
        self._by = list(by)
        self._edges = materialize(edges.select(*by, "src", "dst", "weight"))
        nodes = self._edges.select(
            *by, F.explode(F.array("src", "dst")).alias("node")
        ).distinct()
        if repeatable:
            nodes = with_row_number(nodes, [], nodes.columns).selectExpr(
                *nodes.columns, "position AS id"
            )
        else:
            nodes = nodes.withColumn("id", F.monotonically_increasing_id())
        self.nodes = materialize(nodes)

    @property
    def edges(self) -> DataFrame:
        """The edges as ``src, dst, weight``, with endpoints encoded as integer ids."""
        indexed_edges = join_vertex_attributes(
            self._edges, self.nodes, "node", self._by
        )
        return indexed_edges.selectExpr("src_id AS src", "dst_id AS dst", "weight")

    def decode(self, vertices: DataFrame) -> DataFrame:
        """Map ``id`` back to ``<by>, node`` in a DataFrame with one row per vertex."""
        return self.nodes.join(vertices, "id").drop("id")
