"""Cumulative history of all observed AS links."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swarmlens.functions.dates import collect_distinct_dates, is_in_dates
from swarmlens.sources.periods import as_date
from swarmlens.sources.versioned import VersionedTable
from swarmlens.workspace import write_scratch_table

SCHEMA = "src int, dst int, first_date date, last_date date, days bigint, total_weight bigint, last_weight bigint"


class LinkHistory:
    """Stores one row per AS pair with its first and last link dates, day count, and total and latest weights."""

    def __init__(self, spark: SparkSession, out: str):
        self._table = VersionedTable(spark, out, SCHEMA, key=["src", "dst"])

    def links(self) -> DataFrame:
        """Return the history as of the last committed merge."""
        return self._table.read()

    def merged_dates(self) -> list[datetime.date]:
        """Return the dates already merged into the table."""
        return [as_date(date_str) for date_str in self._table.note().get("dates", [])]

    def merge(self, daily_links: DataFrame) -> list[datetime.date]:
        """Upsert complete daily networks, given as ``date, src, dst, weight``, and return the newly merged dates.

        Batches may overlap or arrive out of order. The rows and the list of merged dates are committed
        atomically, so a date is never double-counted or partially merged.
        """
        merged_dates = self.merged_dates()
        staged = write_scratch_table(
            daily_links.filter(~is_in_dates(merged_dates)),
            dates=collect_distinct_dates(),
        )
        new_dates = [as_date(date_str) for date_str in staged.metrics["dates"]]
        if new_dates:
            incoming_links = staged.rows.selectExpr(
                "src", "dst", "date", "date", "1L", "weight", "weight"
            )
            existing_links = self._table.read(
                matching=incoming_links.select("src", "dst").distinct()
            )
            updated_links = (
                existing_links.union(incoming_links)
                .groupBy("src", "dst")
                .agg(
                    F.min("first_date").alias("first_date"),
                    F.max("last_date").alias("last_date"),
                    F.sum("days").alias("days"),
                    F.sum("total_weight").alias("total_weight"),
                    F.max_by("last_weight", "last_date").alias("last_weight"),
                )
            )
            commit_metadata = {
                "dates": [str(date) for date in sorted(merged_dates + new_dates)]
            }
            self._table.commit(
                len(self._table.versions()), updated_links, commit_metadata
            )
        staged.discard()
        return new_dates
