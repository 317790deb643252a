"""Atomic upserts on plain Parquet, for jobs that must recover from an interruption at any point."""

import datetime
import json
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swarmlens.operators.joins import attach
from swarmlens.sources.dated_tables import create_empty_df
from swarmlens.sources.files import Location

DELETED = "_deleted"

DatePredicate = Callable[[datetime.date], bool]

# Date partitions are named by ordinal, which is defined for every date and unaffected by calendar differences.
_EPOCH_ORDINAL = datetime.date(1970, 1, 1).toordinal()


@dataclass(frozen=True)
class BucketSpec:
    """Hash-partitions a table into ``count`` bucket directories by ``columns``, a subset of its key."""

    columns: Sequence[str]
    count: int

    def of_row(self) -> Column:
        return F.pmod(F.xxhash64(*self.columns), F.lit(self.count))


class VersionedTable:
    """A merge-on-read table with numbered versions. Supports one writer at a time.

    Each commit writes only the changed rows to a new data directory, then publishes a small manifest listing the
    table's data directories. Until then, readers see the previous version. With a ``key``, rows are upserted, and
    a row whose ``_deleted`` column is true acts as a tombstone. Without a key, the table is append-only. A table
    with a ``date`` column is partitioned by date so reads can prune partitions. Other tables can use ``buckets``
    for the same purpose, but the bucket count can't be changed later.

    Whenever ``fan_in`` directories contain the same number of versions, they are compacted into one. Both the
    number of directories to read and the write amplification therefore grow logarithmically with the version count.
    Files are never deleted, so every version stays readable until the :meth:`superseded` directories are expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        fan_in: int = 16,
        buckets: BucketSpec | None = None,
    ):
        self.key = list(key)
        self._spark = spark
        self._root = Location(spark, path)
        self._columns = [column.split()[0] for column in schema.split(",")]
        self._stored_schema = f"{schema}, {DELETED} boolean, _version bigint"
        self._fan_in = fan_in
        self._bucket_count = buckets and buckets.count
        self._subfolder: tuple[str, Column] | None = None
        if buckets:
            self._subfolder = "bucket", buckets.of_row()
        elif "date" in self._columns:
            self._subfolder = "ordinal", F.unix_date("date") + _EPOCH_ORDINAL

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return sorted(
            int(name.removesuffix(".json"))
            for name in (self._root / "versions").glob("*.json")
        )

    def note(self, before: int | None = None) -> dict[str, Any]:
        """Return the commit metadata of the latest version, or of the latest one ``before`` a given version."""
        return self._manifest(before)["note"]

    def dates(self) -> set[datetime.date]:
        """Return the partition dates of a date-partitioned table without reading any data files."""
        return _get_manifest_dates(self._manifest())

    def read(
        self,
        before: int | None = None,
        where: Column | None = None,
        matching: DataFrame | None = None,
        dates: DatePredicate | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the latest snapshot of the table, or the latest one ``before`` a given version.

        All filters are applied before rows are deduplicated by key. ``dates`` or ``buckets`` prune partitions, and
        ``matching`` holds distinct values of a subset of the key columns to semi-join on. If ``where`` matches a
        replaced row, it must also match the replacement.
        """
        manifest = self._manifest(before)
        data_dirs = manifest["folders"]
        selected = (
            buckets
            if dates is None
            else {
                date.toordinal()
                for date in _get_manifest_dates(manifest)
                if dates(date)
            }
        )
        df = self._scan(data_dirs, manifest["days"], selected)
        if where is not None:
            df = df.filter(where)
        if matching is not None:
            df = attach(df, matching, matching.columns, "left_semi")
        if self.key and len(data_dirs) > 1:
            df = self._newest(df)
        return df.filter(~F.col(DELETED)).select(*self._columns)

    def stored_keys(self, dates: DatePredicate) -> DataFrame:
        """Return all stored keys for ``dates``, including those of replaced and deleted rows. Needs no shuffle."""
        manifest = self._manifest()
        selected = {
            date.toordinal() for date in _get_manifest_dates(manifest) if dates(date)
        }
        return self._scan(manifest["folders"], manifest["days"], selected).select(
            *self.key
        )

    def added_by(self, version: int, dates: DatePredicate | None = None) -> DataFrame:
        """Return the rows inserted or updated by ``version``."""
        return self.read(version + 1, where=F.col("_version") == version, dates=dates)

    def commit(
        self,
        version: int,
        changes_df: DataFrame,
        metadata: dict[str, Any] | None = None,
    ) -> None:
        """Commit ``changes_df`` as ``version``. Committing the latest version again is a no-op."""
        latest_version = max(self.versions(), default=-1)
        if version < latest_version:
            raise ValueError(
                f"{self._root} is at version {latest_version} already and can't take version {version}"
            )
        if version == latest_version:
            return
        is_deleted = (
            F.col(DELETED)
            if DELETED in changes_df.columns
            else F.lit(False).alias(DELETED)
        )
        versioned_df = changes_df.select(
            *self._columns, is_deleted, F.lit(version).cast("bigint").alias("_version")
        )
        previous_manifest = self._manifest()
        partitions = previous_manifest["days"]
        data_dirs = self._merged(
            {**previous_manifest["folders"], self._write(versioned_df, partitions): 1},
            partitions,
        )
        live_partitions = {name: partitions[name] for name in data_dirs}
        manifest = {
            "folders": data_dirs,
            "days": live_partitions,
            "buckets": self._bucket_count,
            "note": metadata or {},
        }
        (self._root / f"versions/{version}.json").publish_text(json.dumps(manifest))

    def superseded(self) -> list[str]:
        """List the data directories not needed to read or replay the latest version. Don't call during a write."""
        latest_version = max(self.versions(), default=0)
        referenced_dirs = {
            *self._manifest()["folders"],
            *self._manifest(before=latest_version)["folders"],
        }
        return [
            f"{self._root}/{name}"
            for name in self._root.glob("data/*")
            if name not in referenced_dirs
        ]

    def _merged(
        self, data_dirs: dict[str, int], partitions: dict[str, list[int]]
    ) -> dict[str, int]:
        """Recursively compact the directories with the fewest versions if there are at least ``fan_in`` of them.

        ``data_dirs`` maps each directory to the number of versions it contains.
        """
        min_versions = min(data_dirs.values())
        smallest_dirs = [name for name in data_dirs if data_dirs[name] == min_versions]
        if len(smallest_dirs) < self._fan_in:
            return data_dirs
        df = self._scan(smallest_dirs, partitions)
        compacted_dir = self._write(self._newest(df) if self.key else df, partitions)
        larger_dirs = {
            name: num_versions
            for name, num_versions in data_dirs.items()
            if num_versions > min_versions
        }
        return self._merged(
            {**larger_dirs, compacted_dir: min_versions * len(smallest_dirs)},
            partitions,
        )

    def _manifest(self, before: int | None = None) -> dict[str, Any]:
        versions = [
            version for version in self.versions() if before is None or version < before
        ]
        if not versions:
            return {"folders": {}, "days": {}, "note": {}}
        manifest = json.loads(
            (self._root / f"versions/{versions[-1]}.json").read_text()
        )
        if manifest.get("buckets") != self._bucket_count:
            raise ValueError(
                f"{self._root} has {manifest.get('buckets') or 'no'} buckets, and that can't be changed"
            )
        return manifest

    def _write(self, df: DataFrame, partitions: dict[str, list[int]]) -> str:
        """Write a new data directory and record its date ordinals or bucket IDs in ``partitions``.

        Date-partitioned rows are written without a shuffle. Each task has to sort them anyway, and sorted rows
        compress well.
        """
        data_dir = f"data/{uuid.uuid4().hex}"
        writer = df.write
        if self._subfolder:
            name, partition_expr = self._subfolder
            df = df.withColumn(name, partition_expr)
            if self._bucket_count:
                # Without rebalancing, every task would write a small file to every bucket.
                df = df.hint("rebalance", name)
            sorted_df = df.sortWithinPartitions(name, *(self.key or self._columns))
            writer = sorted_df.write.partitionBy(name)
        writer.parquet(f"{self._root}/{data_dir}", compression="zstd")
        partitions[data_dir] = [
            int(name.partition("=")[2]) for name in (self._root / data_dir).glob("*=*")
        ]
        return data_dir

    def _scan(
        self,
        data_dirs: Iterable[str],
        partitions: Mapping[str, list[int]],
        selected: Collection[int] | None = None,
    ) -> DataFrame:
        if self._subfolder:
            entries = (
                (name, value) for name in data_dirs for value in partitions[name]
            )
            data_dirs = [
                f"{name}/{self._subfolder[0]}={value}"
                for name, value in entries
                if selected is None or value in selected
            ]
        if paths := [f"{self._root}/{name}" for name in data_dirs]:
            return self._spark.read.schema(self._stored_schema).parquet(*paths)
        return create_empty_df(self._spark, self._stored_schema)

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self.key]
        latest_df = df.groupBy(*self.key).agg(
            *(F.max_by(name, "_version").alias(name) for name in value_columns)
        )
        return latest_df.select(*df.columns)


def _get_manifest_dates(manifest: Mapping[str, Any]) -> set[datetime.date]:
    return {
        datetime.date.fromordinal(ordinal)
        for ordinals in manifest["days"].values()
        for ordinal in ordinals
    }
