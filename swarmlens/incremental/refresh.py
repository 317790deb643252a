"""Incremental refresh of daily torrent networks with late-arriving sightings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swarmlens.functions.dates import (
    collect_distinct_dates,
    with_date_column,
    is_in_dates,
    split_date,
)
from swarmlens.operators.projection import project
from swarmlens.plans.sightings import DEFAULT_CAP, memberships
from swarmlens.sources.crawl import Crawl
from swarmlens.sources.dated_tables import read_parquet_or_empty, write_by_date
from swarmlens.sources.periods import ALL_TIME, Dates, Period
from swarmlens.workspace import write_scratch_table

MEMBERSHIPS_SCHEMA = "year int, month int, day int, peeruid string, infohash string"
NETWORKS_SCHEMA = "year int, month int, day int, src string, dst string, weight bigint"


class TorrentNetworkStore:
    """Stores networks under ``<out>/networks`` along with their source memberships, both partitioned by date."""

    def __init__(self, spark: SparkSession, out: str, cap: int = DEFAULT_CAP):
        self._spark = spark
        self._memberships_path = f"{out}/memberships"
        self._networks_path = f"{out}/networks"
        self._cap = cap

    def networks(self, period: Period = ALL_TIME) -> DataFrame:
        """Return the stored edges for ``period`` as ``year, month, day, src, dst, weight``."""
        return read_parquet_or_empty(
            self._spark, self._networks_path, NETWORKS_SCHEMA
        ).filter(period.condition())

    def take_in(self, batch: Crawl) -> DataFrame:
        """Ingest a batch of sightings and return the changed edges with their old and new weights.

        Only the dates in the batch are read and rebuilt, and only those with a changed edge are overwritten.
        Networks are always rebuilt from the stored memberships, so replaying a batch is idempotent and
        completes an interrupted run.
        """
        staged = write_scratch_table(
            memberships(batch, self._cap), dates=collect_distinct_dates()
        )
        affected_dates = Dates(staged.metrics["dates"])
        new_memberships = staged.rows.join(
            self._memberships(affected_dates), staged.rows.columns, "left_anti"
        )
        write_by_date(split_date(new_memberships), self._memberships_path, "append")

        rebuilt = project(
            self._memberships(affected_dates),
            "peeruid",
            "infohash",
            by=["date"],
            new_weight=F.count("*"),
        )
        previous = with_date_column(self.networks(affected_dates)).withColumnRenamed(
            "weight", "old_weight"
        )
        weight_changed = ~F.col("new_weight").eqNullSafe(F.col("old_weight"))
        comparison = write_scratch_table(
            rebuilt.join(previous, ["date", "src", "dst"], "left"),
            replaces=staged,
            dates=collect_distinct_dates(F.when(weight_changed, F.col("date"))),
        )
        if changed_dates := comparison.metrics["dates"]:
            edges = comparison.rows.filter(is_in_dates(changed_dates))
            edges = edges.selectExpr("date", "src", "dst", "new_weight AS weight")
            write_by_date(split_date(edges), self._networks_path, "overwrite")
        return split_date(
            comparison.rows.filter(weight_changed).select(
                "date", "src", "dst", "old_weight", "new_weight"
            )
        )

    def _memberships(self, period: Period) -> DataFrame:
        stored = read_parquet_or_empty(
            self._spark, self._memberships_path, MEMBERSHIPS_SCHEMA
        )
        return with_date_column(stored.filter(period.condition()))
