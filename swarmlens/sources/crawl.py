"""Storage-independent access to the four tables of a crawl."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from swarmlens.sources.periods import ALL_TIME, Period
from swarmlens.sources.tables import (
    ACTIVITY,
    EDGE_LINES,
    MEMBERSHIP_LINES,
    REPORTS,
    SIGHTINGS,
    TORRENTS,
    Table,
)

ROLES = {
    "sightings": SIGHTINGS,
    "activity": ACTIVITY,
    "torrents": TORRENTS,
    "reports": REPORTS,
}
_ALL_ROLES = {**ROLES, "edge_lines": EDGE_LINES, "membership_lines": MEMBERSHIP_LINES}

Place = TypeVar("Place")


class Crawl:
    """A crawl's tables: sightings, the daily activity feed, the torrent catalog and tracker reports.

    Tables are loaded and validated lazily, so a job requires only the tables it reads. The factory methods
    accept the keyword arguments ``sightings``, ``activity``, ``torrents`` and ``reports``, plus ``edge_lines``
    and ``membership_lines`` for the text files that accompany some crawls.
    """

    def __init__(self, loader: Callable[[Table], DataFrame], period: Period = ALL_TIME):
        self._load = cache(loader)
        self.period = period

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Crawl:
        """Return ``source`` if it is already a ``Crawl``; otherwise create one from that directory."""
        return source if isinstance(source, Crawl) else cls.from_folder(spark, source)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **paths: str) -> Crawl:
        """Create a crawl from ``<folder>/<table>.parquet``, with optional per-table path overrides."""
        overrides = _key_by_table(paths)
        return cls(
            lambda table: table.read(
                spark, overrides.get(table) or table.path_in(folder)
            )
        )

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, database: str | None = None, **names: str
    ) -> Crawl:
        """Create a crawl from the session catalog (e.g. a Hive metastore), with optional table name overrides."""
        overrides = _key_by_table(names)
        prefix = f"{database}." if database else ""
        return cls(
            lambda table: table.conform(
                spark.table(overrides.get(table) or prefix + table.name)
            )
        )

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> Crawl:
        """Create a crawl from existing DataFrames."""

        def raise_missing_table(table: Table) -> DataFrame:
            raise ValueError(f"this job needs the table {table.name}")

        return cls(raise_missing_table).replacing(**frames)

    def replacing(self, **frames: DataFrame) -> Crawl:
        """Return a copy of this crawl with the given tables replaced by DataFrames."""
        dfs = _key_by_table(frames)
        return Crawl(
            lambda table: (
                table.conform(dfs[table]) if table in dfs else self._load(table)
            ),
            self.period,
        )

    def during(self, period: Period) -> Crawl:
        """Return a copy restricted to ``period``. Every dated table is filtered, so all scans are pruned."""

        def load(table: Table) -> DataFrame:
            df = self._load(table)
            return df.filter(period.condition()) if table.is_dated else df

        return Crawl(load, period)

    def check(self) -> None:
        """Validate all four tables eagerly to fail fast on a missing table or column."""
        for table in ROLES.values():
            self._load(table)

    def table(self, table: Table) -> DataFrame:
        """Load any table stored with the crawl."""
        return self._load(table)

    @property
    def sightings(self) -> DataFrame:
        return self._load(SIGHTINGS)

    @property
    def activity(self) -> DataFrame:
        return self._load(ACTIVITY)

    @property
    def torrents(self) -> DataFrame:
        return self._load(TORRENTS)

    @property
    def reports(self) -> DataFrame:
        return self._load(REPORTS)


# Query input: a directory of tables, or a Crawl, which may be catalog-backed or restricted to a period.
Source = str | Crawl


def _key_by_table(by_role: Mapping[str, Place]) -> dict[Table, Place]:
    if unknown := sorted(set(by_role) - set(_ALL_ROLES)):
        raise ValueError(
            f"unknown tables {unknown}; expected any of {list(_ALL_ROLES)}"
        )
    return {_ALL_ROLES[role]: value for role, value in by_role.items()}
