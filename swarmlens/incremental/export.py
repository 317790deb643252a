"""Export torrent networks with stable 64-bit vertex ids, for graph tools that don't support string ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swarmlens.functions.dates import DAY_FIELDS
from swarmlens.networks.cooccurrence import torrent_network
from swarmlens.operators.joins import join_vertex_attributes
from swarmlens.operators.ranking import with_row_number
from swarmlens.plans.sightings import DEFAULT_CAP, check_cap
from swarmlens.plans.torrent_numbers import TorrentIndexer
from swarmlens.sources.crawl import Crawl
from swarmlens.sources.edge_files import EdgeTree
from swarmlens.sources.periods import Period
from swarmlens.sources.versioned import VersionedTable
from swarmlens.workspace import write_scratch_table


class TorrentGraphExport:
    """Stores daily edge files under ``<out>/edges`` and the id-to-infohash mapping under ``<out>/dictionary``."""

    def __init__(self, spark: SparkSession, out: str, cap: int = DEFAULT_CAP):
        check_cap(cap)
        self._spark = spark
        self._edges_path = f"{out}/edges"
        self._cap = cap
        self._dictionary = VersionedTable(
            spark, f"{out}/dictionary", "id bigint, infohash string"
        )

    def dictionary(self) -> DataFrame:
        """Return the ``id, infohash`` mapping. Ids are consecutive, start at 1 and never change."""
        return self._dictionary.read()

    def export(self, crawl: Crawl, period: Period) -> None:
        """Write the networks for ``period``, overwriting any previous export of that period.

        New torrents are assigned ids ordered by the date of their first edge, then by infohash. The ids are committed
        to the dictionary before any edge file references them, so an interrupted run is safe to retry.
        """
        indexer = TorrentIndexer(crawl.during(period))
        edges = write_scratch_table(torrent_network(indexer.crawl, self._cap))
        endpoints = edges.rows.select(
            "date", F.explode(F.array("src", "dst")).alias("infohash")
        )
        first_seen = indexer.decode(
            endpoints.groupBy("infohash").agg(F.min("date").alias("date")), "infohash"
        )
        new_torrents = with_row_number(
            first_seen.join(self.dictionary(), "infohash", "left_anti"),
            [],
            ["date", "infohash"],
        )
        new_entries = new_torrents.withColumn(
            "id", F.col("position") + self.dictionary().count()
        )
        self._dictionary.commit(len(self._dictionary.versions()), new_entries)

        id_lookup = write_scratch_table(
            indexer.names.join(self.dictionary(), "infohash").select("number", "id")
        )
        encoded = join_vertex_attributes(edges.rows, id_lookup.rows, "number")
        output_edges = encoded.selectExpr(
            "date",
            "least(src_id, dst_id) AS src",
            "greatest(src_id, dst_id) AS dst",
            "weight",
        )
        EdgeTree(self._spark, self._edges_path, self._cap, period).write(
            output_edges, replace=True
        )
        edges.discard()
        id_lookup.discard()

    def edges(self) -> DataFrame:
        """Read the exported edges as ``year, month, day, src, dst, src_infohash, dst_infohash, weight``."""
        stored = EdgeTree(self._spark, self._edges_path, self._cap).read(
            "bigint", "bigint"
        )
        decoded = join_vertex_attributes(stored, self.dictionary(), "id")
        return decoded.select(
            *DAY_FIELDS, "src", "dst", "src_infohash", "dst_infohash", "weight"
        )
