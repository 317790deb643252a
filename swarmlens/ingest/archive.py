"""Import archived edge files whose cap and period are encoded only in their paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swarmlens.ingest.edge_lines import (
    filter_invalid_lines,
    parse_edge_lines,
    filter_valid_lines,
)
from swarmlens.operators.joins import attach
from swarmlens.sources.dated_tables import read_parquet_or_empty
from swarmlens.sources.layouts import ARCHIVE_LAYOUT, Layout

WHOLE_DAY = -1

EDGES_SCHEMA = "path string, src bigint, dst bigint, weight double"
QUARANTINE_SCHEMA = "path string, line string, reason string"


class EdgeArchive:
    """Stores typed edges under ``<out>/edges`` and rejected lines under ``<out>/quarantine``.

    ``layout`` defaults to the path layout of older crawls. Use ``TREE_LAYOUT`` for files written by this library.
    """

    def __init__(self, spark: SparkSession, out: str, layout: Layout = ARCHIVE_LAYOUT):
        self._spark = spark
        self._layout = layout
        self._edges_path = f"{out}/edges"
        self._quarantine_path = f"{out}/quarantine"

    def edges(self) -> DataFrame:
        """Return one row per valid line. ``hour`` is -1 for daily graphs."""
        period_schema = "".join(f"{field} int, " for field in self._layout.fields)
        return read_parquet_or_empty(
            self._spark, self._edges_path, period_schema + EDGES_SCHEMA
        )

    def quarantined(self) -> DataFrame:
        """Return the invalid lines, plus all lines from files whose path doesn't match the layout."""
        return read_parquet_or_empty(
            self._spark, self._quarantine_path, QUARANTINE_SCHEMA
        )

    def import_lines(self, lines: DataFrame) -> None:
        """Append new ``path, line`` rows from both new and previously imported files.

        Each table receives only the occurrences of a line that it is missing, so re-importing is idempotent and
        completes an import interrupted between the two writes. Lines removed from a source file are not deleted.
        """
        parsed = self._with_period(parse_edge_lines(lines)).withColumn(
            "reason",
            F.when(F.col("max_torrents").isNull(), "unfit_path").otherwise(
                F.col("reason")
            ),
        )
        edges = _filter_new_rows(filter_valid_lines(parsed), self.edges()).hint(
            "rebalance", *self._layout.fields
        )
        edges.write.mode("append").partitionBy("max_torrents", "month").parquet(
            self._edges_path
        )
        rejected = _filter_new_rows(
            filter_invalid_lines(parsed), self.quarantined()
        ).hint("rebalance")
        rejected.write.mode("append").parquet(self._quarantine_path)

    def inventory(self) -> DataFrame:
        """Summarize the archive as ``files, edges, bad_lines, total_weight`` per cap and period."""
        lines = (
            self.edges()
            .select("path", "weight")
            .unionByName(self.quarantined().select("path"), True)
        )
        file_stats = lines.groupBy("path").agg(
            F.count("weight").alias("edges"),
            F.count("*").alias("lines"),
            F.sum("weight").alias("weight"),
        )
        return (
            self._with_period(file_stats)
            .filter(F.col("max_torrents").isNotNull())
            .groupBy(*self._layout.fields)
            .agg(
                F.count("*").alias("files"),
                F.sum("edges").alias("edges"),
                F.sum(F.col("lines") - F.col("edges")).alias("bad_lines"),
                F.coalesce(F.sum("weight"), F.lit(0.0)).alias("total_weight"),
            )
        )

    def _with_period(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self._layout.parse("path")).fillna({"hour": WHOLE_DAY})


def _filter_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return rows not yet stored. Only files on both sides are compared row by row; new files pass through."""

    def filter_by_path(df: DataFrame, other: DataFrame, how: str) -> DataFrame:
        return attach(df, other.select("path").distinct(), ["path"], how).select(
            *existing.columns
        )

    added_rows = filter_by_path(incoming, existing, "left_semi").exceptAll(
        filter_by_path(existing, incoming, "left_semi")
    )
    return filter_by_path(incoming, existing, "left_anti").union(added_rows)
