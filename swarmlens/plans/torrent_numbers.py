"""Integer surrogate keys for infohashes, for jobs that repeatedly shuffle torrents or torrent pairs."""

from pyspark.sql import DataFrame

from swarmlens.operators.joins import attach
from swarmlens.operators.ranking import with_row_number
from swarmlens.sources.crawl import Crawl
from swarmlens.sources.tables import SIGHTINGS, Table
from swarmlens.workspace import materialize


class TorrentIndexer:
    """Assign integer IDs to sighted torrents in infohash order, preserving comparisons and tie-breaking.

    An infohash takes 40 bytes that a shuffle can't compress. ``names`` is the ``number, infohash`` lookup table.
    """

    def __init__(self, crawl: Crawl):
        self._crawl = crawl
        torrents = with_row_number(
            crawl.sightings.select("infohash").dropna().distinct(), [], ["infohash"]
        )
        self.names = materialize(torrents.selectExpr("position AS number", "infohash"))

    @property
    def crawl(self) -> Crawl:
        """The crawl with each sighting's ``infohash`` encoded as an ID. The catalog and reports are unchanged."""

        def load_table(table: Table) -> DataFrame:
            df = self._crawl.table(table)
            if table != SIGHTINGS:
                return df
            return _remap_column(
                df, "infohash", self.names.select("infohash", "number"), "inner"
            )

        return Crawl(load_table, self._crawl.period)

    def decode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the integer IDs in ``columns`` with their infohashes, preserving nulls."""
        for column in columns:
            df = _remap_column(df, column, self.names, "left")
        return df


def _remap_column(
    df: DataFrame, column: str, mapping: DataFrame, how: str
) -> DataFrame:
    joined = attach(df, mapping.toDF(column, "_replacement"), [column], how)
    return (
        joined.drop(column).withColumnRenamed("_replacement", column).select(df.columns)
    )
