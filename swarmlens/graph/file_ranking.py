"""PageRank for the graphs in a directory tree of edge files, with day-over-day comparison."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swarmlens.functions.dates import calendar_date
from swarmlens.graph.centrality import pagerank, pagerank_by_group
from swarmlens.graph.messaging import Graph, aggregate_messages
from swarmlens.graph.numbering import VertexIndexer
from swarmlens.ingest.edge_lines import (
    validate_lines,
    parse_edge_lines,
    to_undirected,
    filter_valid_lines,
)
from swarmlens.operators.joins import attach
from swarmlens.sources.edge_files import read_lines
from swarmlens.sources.layouts import TREE_LAYOUT
from swarmlens.workspace import materialize, write_scratch_table

# A task needs about 100 bytes per line. Graphs above this limit are distributed across all tasks.
_MAX_LINES_PER_TASK = 2**23


def rank_edge_files(
    spark: SparkSession, path: str, *, ids: str = "bigint", damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for each graph in the edge files at ``path``.

    Returns ``max_torrents, year, month, day, hour, id, degree, strength, score, previous_score``.

    Graphs are identified by fields parsed from the directory names. Missing fields are null, so a standalone file is
    one undated graph. Each graph is undirected, keeps only positive weights, and has scores that sum to 1.
    ``previous_score`` is the vertex's score on the previous calendar day, if any. An invalid line raises
    ``InvalidEdgeLine``.

    Lines are parsed once, and paths once per file. Each graph is then ranked within a single task, except for
    graphs too large for one, which use the distributed join-based implementation.
    """
    parsed = parse_edge_lines(read_lines(spark, path), ids)
    parsed_table = write_scratch_table(parsed.drop("line"), invalid=F.count("reason"))
    if parsed_table.metrics["invalid"]:
        validate_lines(parsed)
    lines = to_undirected(filter_valid_lines(parsed_table.rows).filter("weight > 0"))

    path_fields = F.struct(
        *(field.alias(name) for name, field in TREE_LAYOUT.parse("path").items())
    )
    files = aggregate_messages(lines, "path", lines="count(*)").withColumn(
        "folder", path_fields
    )
    folders = aggregate_messages(
        files,
        "folder",
        paths="collect_list(path)",
        is_large=f"sum(lines) > {_MAX_LINES_PER_TASK}",
    )
    graphs = write_scratch_table(
        folders.withColumn("graph", F.monotonically_increasing_id()),
        large=F.count_if("is_large"),
    )

    def get_graph_lines(condition: str) -> DataFrame:
        paths = graphs.rows.filter(condition).selectExpr(
            "graph", "explode(paths) AS path"
        )
        return lines.join(F.broadcast(paths), "path")

    ranked = pagerank_by_group(get_graph_lines("NOT is_large"), "graph", damping)
    if graphs.metrics["large"]:
        ranked = ranked.unionByName(
            _rank_disjoint_union(get_graph_lines("is_large"), damping)
        )
    scores = attach(
        materialize(ranked), graphs.rows.select("graph", "folder"), ["graph"]
    ).select("folder.*", "id", "degree", "strength", "score")
    parsed_table.discard()
    date_window = Window.partitionBy("max_torrents", "hour", "id").orderBy(
        F.unix_date(calendar_date())
    )
    previous_score = F.max("score").over(date_window.rangeBetween(-1, -1))
    return scores.withColumn(
        "previous_score", F.when(calendar_date().isNotNull(), previous_score)
    )


def _rank_disjoint_union(lines: DataFrame, damping: float) -> DataFrame:
    """Compute PageRank for graphs of any size in a single run over their disjoint union.

    No score flows between the graphs, so each gets its own PageRank multiplied by its fraction of the vertices.
    The scores are rescaled to remove that factor.
    """
    indexer = VertexIndexer(
        aggregate_messages(lines, "graph", "src", "dst", weight="sum(weight)"),
        ["graph"],
    )
    union_graph = Graph(indexer.edges)
    ranked = indexer.decode(
        union_graph.vertices.join(pagerank(union_graph, damping), "id")
    )
    return attach(
        ranked,
        aggregate_messages(indexer.nodes, "graph", vertices="count(*)"),
        ["graph"],
    ).selectExpr(
        "graph",
        "node AS id",
        "degree",
        "strength",
        f"score * {union_graph.vertex_count} / vertices AS score",
    )
