"""Run the ingestion jobs with default settings on a table directory or a crawl, writing output to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from swarmlens.functions.dates import split_date
from swarmlens.ingest import derived_tables, edge_lines
from swarmlens.ingest.archive import EdgeArchive
from swarmlens.ingest.collectors import write_merged_sightings
from swarmlens.ingest.membership_dump import write_membership_network
from swarmlens.ingest.sightings import load_sightings
from swarmlens.plans import sightings
from swarmlens.plans.catalog import get_catalog_sizes
from swarmlens.plans.sightings import DEFAULT_CAP
from swarmlens.sources.crawl import Crawl, Source
from swarmlens.sources.edge_files import write_edge_list
from swarmlens.sources.tables import EDGE_LINES, MEMBERSHIP_LINES, SECOND_SIGHTINGS
from swarmlens.workspace import materialize, new_scratch_path


def _load_archived_graph(
    spark: SparkSession, source: Source
) -> edge_lines.PropertyGraph:
    return edge_lines.load_graph(
        spark, Crawl.of(spark, source).table(EDGE_LINES), strict=False
    )


def graph_load(spark: SparkSession, source: Source) -> DataFrame:
    """Return all archived edges as written, and quarantine invalid lines."""
    graph = _load_archived_graph(spark, source)
    edge_lines.quarantine(graph.rejected, new_scratch_path(spark, "quarantine"))
    return graph.edges


def graph_vertices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the vertices of the archived graph with their outgoing and incoming edge counts."""
    return _load_archived_graph(spark, source).vertices_with_edge_counts()


def edge_line_quarantine(spark: SparkSession, source: Source) -> DataFrame:
    """Quarantine invalid archived lines and return them with their rejection reasons."""
    return edge_lines.quarantine(
        _load_archived_graph(spark, source).rejected,
        new_scratch_path(spark, "quarantine"),
    )


def merged_edge_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Merge all archived files into one undirected graph, write it as an edge list and return it."""
    merged = materialize(
        edge_lines.merge_edge_files(Crawl.of(spark, source).table(EDGE_LINES))
    )
    write_edge_list(merged, new_scratch_path(spark, "merged_edges"))
    return merged


def edge_archive_import(spark: SparkSession, source: Source) -> DataFrame:
    """Import the archived files and return a summary per cap and period."""
    archive = EdgeArchive(spark, new_scratch_path(spark, "archive"))
    archive.import_lines(Crawl.of(spark, source).table(EDGE_LINES))
    return archive.inventory()


def membership_file_network(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Build the torrent network from the undated membership dump."""
    lines = Crawl.of(spark, source).table(MEMBERSHIP_LINES)
    return write_membership_network(
        spark, lines, new_scratch_path(spark, "membership_network"), cap=cap
    )


def sightings_validate_load(spark: SparkSession, source: Source) -> DataFrame:
    """Load the raw sightings and return the loaded, duplicate and rejected row counts per date."""
    return load_sightings(
        Crawl.of(spark, source).sightings, new_scratch_path(spark, "loaded")
    )


def collector_merge(spark: SparkSession, source: Source) -> DataFrame:
    """Merge both collectors' sightings into a date-partitioned table, with each row's source and a conflict flag."""
    crawl = Crawl.of(spark, source)
    return write_merged_sightings(
        crawl.sightings,
        crawl.table(SECOND_SIGHTINGS),
        new_scratch_path(spark, "merged_sightings"),
    )


def daily_peer_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Count torrents per peer and day, as a substitute for the activity feed."""
    return derived_tables.write_activity(
        Crawl.of(spark, source), new_scratch_path(spark, "activity")
    )


def eligible_sightings(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Return the sightings of peers within the activity cap, from which all networks are built."""
    return sightings.get_eligible_sightings(Crawl.of(spark, source), cap)


def swarm_records(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Write nested swarm records and read them back as one row per daily swarm and AS."""
    out = new_scratch_path(spark, "swarm_records")
    return derived_tables.explode_swarm_members(
        derived_tables.write_swarm_records(Crawl.of(spark, source), out, cap=cap)
    )


def as_home_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return each AS's home country, and use it to impute missing countries in the sightings."""
    out = new_scratch_path(spark, "located_sightings")
    return derived_tables.write_imputed_sightings(Crawl.of(spark, source), out)


def torrent_size_bytes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cataloged torrent's size in bytes, with data quality indicators for its catalog entries."""
    return get_catalog_sizes(Crawl.of(spark, source).torrents)
