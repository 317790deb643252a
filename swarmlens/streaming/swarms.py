"""Streaming jobs that compute per-swarm metrics."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swarmlens.functions.dates import split_date
from swarmlens.functions.known import known_or_null
from swarmlens.functions.traffic import leecher_factor
from swarmlens.plans.sightings import filter_valid_sightings
from swarmlens.plans.trackers import usable_reports
from swarmlens.sources.versioned import VersionedTable
from swarmlens.streaming.job import (
    StreamJob,
    upsert_increments,
    build_date_predicate,
    insert_unseen_rows,
    union_with_new_flag,
    filter_new_rows,
)
from swarmlens.workspace import Stored, repartition_by_keys


class HourlySwarmSizes(StreamJob):
    """Count distinct ``peers``, known ``ases`` and known ``countries`` per torrent and hour."""

    _COUNTS = ("peers", "ases", "countries")

    @cached_property
    def _sizes(self) -> VersionedTable:
        schema = "date date, hour int, infohash string, peers bigint, ases bigint, countries bigint"
        return self._table("sizes", schema, "date", "infohash", "hour")

    @cached_property
    def _members(self) -> VersionedTable:
        return self._table(
            "members", "date date, infohash string, hour int, kind int, member string"
        )

    def start(self, sightings: DataFrame) -> StreamingQuery:
        """Start the streaming query. State has one row per member, so row size is independent of swarm size."""
        member_columns = [
            "peeruid",
            known_or_null("asnumber"),
            known_or_null("country"),
        ]
        return self._start(
            filter_valid_sightings(sightings, "hour").select(
                *self._sizes.key, *member_columns
            )
        )

    def result(self) -> DataFrame:
        return split_date(self._sizes.read())

    def _apply(self, batch: Stored, version: int) -> None:
        """Store and count new members. Each sighting is exploded into three member rows only after the shuffle."""
        swarm_key = self._sizes.key
        existing_members = self._members.read(
            version, dates=build_date_predicate(batch)
        ).selectExpr(
            *swarm_key,
            "if(kind = 0, member, NULL) AS peeruid",
            "int(if(kind = 1, member, NULL)) AS asnumber",
            "if(kind = 2, member, NULL) AS country",
        )
        members = repartition_by_keys(
            union_with_new_flag(existing_members, batch.rows), *swarm_key
        ).selectExpr(
            *swarm_key,
            "is_new",
            "posexplode(array(peeruid, string(asnumber), country)) AS (kind, member)",
        )
        self._members.commit(
            version, filter_new_rows(members.filter("member IS NOT NULL"))
        )
        counts = [
            F.count_if(F.col("kind") == kind).alias(name)
            for kind, name in enumerate(self._COUNTS)
        ]
        increments = (
            self._members.added_by(version, build_date_predicate(batch))
            .groupBy(*swarm_key)
            .agg(*counts)
        )
        upsert_increments(self._sizes, increments, build_date_predicate(batch), version)


class LeecherDemand(StreamJob):
    """Estimate from tracker reports how many observed peers are ``downloading``, per swarm and day."""

    @cached_property
    def _swarms(self) -> VersionedTable:
        schema = "date date, infohash string, peers bigint, reports bigint, seeders bigint, leechers bigint"
        return self._table("swarms", schema, "date", "infohash")

    @cached_property
    def _memberships(self) -> VersionedTable:
        return self._table("memberships", "date date, infohash string, peeruid string")

    def start(self, sightings: DataFrame, reports: DataFrame) -> StreamingQuery:
        """Start a query on both streams. Each updates its own totals, so either can run ahead without buffering."""
        swarm_key = self._swarms.key
        report_counts = usable_reports(reports).select(*swarm_key, "seeder", "leecher")
        return self._start(
            filter_valid_sightings(sightings)
            .select(*swarm_key, "peeruid")
            .unionByName(report_counts, allowMissingColumns=True)
        )

    def result(self) -> DataFrame:
        swarms = self._swarms.read().filter("peers > 0 AND reports > 0").drop("reports")
        downloading = F.col("peers") * leecher_factor(
            F.col("seeders"), F.col("leechers")
        )
        return split_date(swarms.withColumn("downloading", downloading))

    def _apply(self, batch: Stored, version: int) -> None:
        new_memberships = insert_unseen_rows(
            self._memberships, batch.rows.filter("peeruid IS NOT NULL"), batch, version
        )
        new_rows = new_memberships.unionByName(
            batch.rows.filter("peeruid IS NULL"), allowMissingColumns=True
        )
        increments = (
            new_rows.fillna(0)
            .groupBy(*self._swarms.key)
            .agg(
                F.count("peeruid").alias("peers"),
                F.count_if(F.isnull("peeruid")).alias("reports"),
                F.sum("seeder").alias("seeders"),
                F.sum("leecher").alias("leechers"),
            )
        )
        upsert_increments(
            self._swarms, increments, build_date_predicate(batch), version
        )
