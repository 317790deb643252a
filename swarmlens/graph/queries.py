"""Queries that run the graph algorithms with default settings on a directory of tables or a crawl.

The *traffic graph* merges all archived edge files. The *torrent network* links torrents shared by the same peer
on the same day.
"""

from pyspark.sql import DataFrame, SparkSession

from swarmlens.functions.dates import split_date
from swarmlens.graph import (
    centrality,
    communities,
    connectivity,
    distances,
    evolution,
    reduction,
    structure,
)
from swarmlens.graph.betweenness import approximate_betweenness
from swarmlens.graph.file_ranking import rank_edge_files
from swarmlens.graph.messaging import Graph
from swarmlens.graph.numbering import VertexIndexer
from swarmlens.ingest.edge_lines import build_traffic_graph
from swarmlens.networks.cooccurrence import (
    country_network,
    build_overall_torrent_network,
    build_torrent_star_edges,
)
from swarmlens.plans.sightings import DEFAULT_CAP
from swarmlens.plans.torrent_numbers import TorrentIndexer
from swarmlens.sources.crawl import Crawl, Source
from swarmlens.sources.edge_files import write_edge_list
from swarmlens.sources.tables import EDGE_LINES
from swarmlens.workspace import materialize, new_scratch_path


def _load_traffic_graph(spark: SparkSession, source: Source) -> Graph:
    return Graph(build_traffic_graph(Crawl.of(spark, source).table(EDGE_LINES)))


def graph_degrees(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each AS's degree, total traffic, traffic concentration and mean neighbour degree."""
    return structure.degree_profile(_load_traffic_graph(spark, source))


def graph_rich_club(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the traffic graph's degree distribution and rich-club coefficients."""
    return structure.rich_club(_load_traffic_graph(spark, source))


def graph_core_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each AS's k-core number in the traffic graph."""
    return structure.core_numbers(_load_traffic_graph(spark, source))


def graph_components(spark: SparkSession, source: Source) -> DataFrame:
    """Find the connected components of the traffic graph."""
    return connectivity.connected_components(
        build_traffic_graph(Crawl.of(spark, source).table(EDGE_LINES))
    )


def graph_backbone(spark: SparkSession, source: Source) -> DataFrame:
    """Return the statistically significant edges of the traffic graph, and also write them as an edge list."""
    edges = materialize(reduction.backbone(_load_traffic_graph(spark, source)))
    write_edge_list(edges, new_scratch_path(spark, "backbone"))
    return edges


def graph_sparsify(spark: SparkSession, source: Source) -> DataFrame:
    """Sample the traffic graph's edges, rescaling weights to give unbiased traffic estimates."""
    return reduction.sparsify(_load_traffic_graph(spark, source))


def graph_pagerank(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each AS's weighted PageRank in the traffic graph."""
    return centrality.pagerank(_load_traffic_graph(spark, source))


def graph_label_propagation(spark: SparkSession, source: Source) -> DataFrame:
    """Detect communities in the traffic graph with ten iterations of label propagation."""
    return communities.label_propagation(_load_traffic_graph(spark, source))


def graph_shortest_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each AS's hop count and weighted distance from the three highest-degree hubs."""
    graph = _load_traffic_graph(spark, source)
    return distances.shortest_paths(
        graph, distances.get_top_hubs(graph, 3)
    ).withColumnRenamed("source", "hub")


def approx_closeness(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each AS's neighbourhood sizes and harmonic closeness."""
    return distances.approximate_closeness(_load_traffic_graph(spark, source))


def approx_betweenness(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each AS's betweenness centrality."""
    return approximate_betweenness(_load_traffic_graph(spark, source))


def country_eigenvector_daily(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Compute each country's eigenvector centrality in each daily country network."""
    scores = centrality.eigenvector_centrality(
        country_network(Crawl.of(spark, source), cap), ["date"]
    )
    return split_date(scores.withColumnRenamed("node", "country"))


def torrent_components_daily(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Find the connected components of each daily torrent network."""
    indexer = TorrentIndexer(Crawl.of(spark, source))
    components = connectivity.connected_components(
        build_torrent_star_edges(indexer.crawl, cap), ["date"]
    )
    return split_date(
        indexer.decode(components, "id", "component").withColumnRenamed(
            "id", "infohash"
        )
    )


def torrent_triangles(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Compute each torrent's triangle count and local clustering coefficient over the whole crawl."""
    indexer = VertexIndexer(build_overall_torrent_network(Crawl.of(spark, source), cap))
    return indexer.decode(structure.triangles(Graph(indexer.edges))).withColumnRenamed(
        "node", "infohash"
    )


def torrent_spanning_forest(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Compute the maximum spanning forest of the torrent network."""
    indexer = TorrentIndexer(Crawl.of(spark, source))
    forest = connectivity.maximum_spanning_forest(
        build_overall_torrent_network(indexer.crawl, cap)
    )
    return indexer.decode(forest, "src", "dst")


def torrent_communities(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Detect Louvain communities in the torrent network of the whole crawl."""
    indexer = TorrentIndexer(Crawl.of(spark, source))
    memberships = communities.louvain(build_overall_torrent_network(indexer.crawl, cap))
    return indexer.decode(memberships, "node", "community").withColumnRenamed(
        "node", "infohash"
    )


def community_evolution(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Track week-over-week births, merges, splits and deaths of torrent communities."""
    return evolution.classify_transitions(
        evolution.detect_weekly_communities(Crawl.of(spark, source), cap)
    )
