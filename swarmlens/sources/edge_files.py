"""Text edge lists: one ``src<TAB>dst<TAB>weight`` line per edge, unordered and without a header."""

import datetime
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swarmlens.functions.dates import DAY_FIELDS, is_in_hours, split_date
from swarmlens.functions.text import SEPARATOR, escape, unescape
from swarmlens.sources.dated_tables import create_empty_df
from swarmlens.sources.files import Location
from swarmlens.sources.periods import ALL_TIME, Period
from swarmlens.workspace import default_partition_count


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the text files at ``path`` as ``path, line`` rows."""
    return _with_file_paths(
        spark.read.option("recursiveFileLookup", True).text(str(path))
    )


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream text files as they arrive, with the same schema as :func:`read_lines`."""
    return _with_file_paths(
        spark.readStream.option("recursiveFileLookup", True).text(str(path))
    )


def write_edge_list(edges: DataFrame, output_path: str) -> None:
    """Write a single graph's ``src, dst, weight`` edges to a new directory."""
    edges.select(_format_edge_line(edges)).write.text(str(output_path))


def read_edge_list(
    spark: SparkSession, path: str, ids: str = "bigint", weights: str = "double"
) -> DataFrame:
    """Read the output of :func:`write_edge_list`, casting IDs and weights to the given types."""
    return _parse_edges(spark.read.text(str(path)), ids, weights)


@dataclass(frozen=True)
class EdgeTree:
    """A time series of graphs, partitioned as ``<out>/max_torrents=N/year=Y/month=M/day=D[/hour=H]``.

    An instance covers the partitions for one ``cap`` within ``period``: one per day, or one per hour in ``hours``.
    Runs with other caps, dates or hours can share ``out``; their partitions are never modified.
    """

    spark: SparkSession
    out: str
    cap: int
    period: Period = ALL_TIME
    hours: range | None = None

    @property
    def _levels(self) -> list[str]:
        return [*DAY_FIELDS] if self.hours is None else [*DAY_FIELDS, "hour"]

    @cached_property
    def _root(self) -> Location:
        return Location(self.spark, self.out) / f"max_torrents={self.cap}"

    def check_writable(self, replace: bool) -> None:
        """Raise ``FileExistsError`` if a write would mix daily and hourly data, or overwrite without ``replace``."""
        other_grain = "hour=*" if self.hours is None else "part-*"
        if self._root.glob(f"year=*/month=*/day=*/{other_grain}"):
            raise FileExistsError(
                f"{self._root} can't hold both daily and hourly graphs"
            )
        if not replace and (existing := self._folders(self._levels)):
            raise FileExistsError(
                f"{self._root / existing[0]} exists already; ask to replace it"
            )

    def write(
        self, edges: DataFrame, *, replace: bool = False, by_period: bool = False
    ) -> None:
        """Write ``date[, hour], src, dst, weight`` rows. No partition is created for a period without edges.

        With ``replace``, existing partitions are overwritten only after all new output is computed, and those that
        no longer have edges are truncated. Set ``by_period`` to skip the shuffle when ``edges`` is already
        partitioned by period.
        """
        self.check_writable(replace)
        previous_files = self._files() if replace else set()
        partitioned = (
            split_date(edges) if by_period else self._by_period(split_date(edges))
        )
        # Edges are about twice as large as text, so format them only after the shuffle and sort.
        lines = partitioned.sortWithinPartitions(*self._levels).select(
            *self._levels, _format_edge_line(edges)
        )
        # Each dynamic overwrite has its own staging directory, so runs for different periods can write concurrently.
        writer = lines.write.partitionBy(*self._levels).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").text(str(self._root))
        stale_files = previous_files and previous_files & self._files()
        for folder in {file.rpartition("/")[0] for file in stale_files}:
            lines.select("value").limit(0).write.mode("overwrite").text(
                str(self._root / folder)
            )

    def read(self, ids: str = "bigint", weights: str = "double") -> DataFrame:
        """Read ``max_torrents, year, month, day[, hour], src, dst, weight``, taking the keys from partition paths."""
        keys = ["max_torrents", *self._levels]
        schema = ", ".join(["value string", *(f"{key} int" for key in keys)])
        day_paths = [f"{self._root}/{folder}" for folder in self._folders(DAY_FIELDS)]
        if any(Location(self.spark, path).any_data_file() for path in day_paths):
            lines = (
                self.spark.read.schema(schema)
                .option("basePath", str(self.out))
                .text(day_paths)
            )
        else:
            lines = create_empty_df(self.spark, schema)
        if self.hours is not None:
            lines = lines.filter(is_in_hours(self.hours))
        return _parse_edges(lines, ids, weights, *keys)

    def _by_period(self, edges: DataFrame) -> DataFrame:
        """Repartition by period to limit the number of output files. A single graph is not shuffled."""
        num_graphs = (
            len(self.period.days()) * len(self.hours or [None])
            if self.period.is_bounded
            else math.inf
        )
        if num_graphs == 1:
            return edges
        if len(self.hours or ()) > 1 and num_graphs > (
            num_partitions := default_partition_count(self.spark)
        ):
            # Graphs outnumber tasks and per-directory overhead dominates, which AQE doesn't account for.
            return edges.repartition(num_partitions, *self._levels)
        # Rebalancing writes one file per small graph and splits large graphs across tasks.
        return edges.hint("rebalance", *self._levels)

    def _files(self) -> set[str]:
        """Return the files in this instance's partitions, relative to ``_root``."""
        folders = self._folders(self._levels)
        return set(self._root.glob(f"{{{','.join(folders)}}}/*")) if folders else set()

    def _folders(self, levels: Sequence[str]) -> list[str]:
        """List this instance's existing partition directories at the depth of ``levels``, relative to ``_root``."""

        def is_in_range(folder: str) -> bool:
            year, month, day, *hour = (
                int(level.split("=")[1]) for level in folder.split("/")
            )
            return datetime.date(year, month, day) in self.period and all(
                h in self.hours for h in hour
            )

        return list(
            filter(
                is_in_range, self._root.glob("/".join(f"{level}=*" for level in levels))
            )
        )


def _with_file_paths(df: DataFrame) -> DataFrame:
    return df.selectExpr("_metadata.file_path AS path", "value AS line")


def _format_edge_line(edges: DataFrame) -> Column:
    dtypes = dict(edges.dtypes)
    fields = [
        escape(F.col(name)) if dtypes[name] == "string" else F.col(name).cast("string")
        for name in ("src", "dst", "weight")
    ]
    return F.concat_ws(SEPARATOR, *fields).alias("value")


def _parse_edges(lines: DataFrame, ids: str, weights: str, *keys: str) -> DataFrame:
    def parse(position: int, dtype: str) -> Column:
        text = F.substring_index(
            F.substring_index("value", SEPARATOR, position), SEPARATOR, -1
        )
        return unescape(text) if dtype == "string" else text.cast(dtype)

    return lines.select(*keys, parse(1, ids), parse(2, ids), parse(3, weights)).toDF(
        *keys, "src", "dst", "weight"
    )
