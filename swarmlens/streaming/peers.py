"""Per-peer streaming jobs: online sessions and alerts for peers that exceed the daily torrent cap."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swarmlens.functions.dates import (
    HOURS_PER_DAY,
    collect_distinct_dates,
    hour_index,
    split_date,
)
from swarmlens.operators.joins import attach
from swarmlens.operators.sessions import (
    MAX_GAP_HOURS,
    session_span_columns,
    with_session_start,
)
from swarmlens.plans.sightings import DEFAULT_CAP, PEER_DAY, filter_valid_sightings
from swarmlens.sources.periods import Dates
from swarmlens.sources.versioned import DELETED, BucketSpec
from swarmlens.streaming.job import (
    DEFAULT_BUCKETS,
    StreamJob,
    build_date_predicate,
    insert_unseen_rows,
)
from swarmlens.workspace import Stored, repartition_by_keys, write_scratch_table


class PeerSessions(StreamJob):
    """Sessionize each peer's sightings across all torrents. Late data can extend a session or merge two.

    Sessions are bucketed by peer into ``buckets`` buckets, and a batch reads only the buckets that contain its peers.
    """

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        max_gap_hours: int = MAX_GAP_HOURS,
        *,
        buckets: int = DEFAULT_BUCKETS,
        **options: Any,
    ):
        super().__init__(spark, out, **options)
        self._gap = max_gap_hours
        self._seen = self._table(
            "seen", "peeruid string, date date, hour_index bigint, infohash string"
        )
        self._buckets = BucketSpec(["peeruid"], buckets)
        schema = "peeruid string, start bigint, end bigint, torrents bigint"
        self._sessions = self._table(
            "sessions", schema, "peeruid", "start", buckets=self._buckets
        )

    def start(self, sightings: DataFrame) -> StreamingQuery:
        """Start the streaming query on ``sightings``."""
        return self._start(
            filter_valid_sightings(sightings, "hour").select(
                *PEER_DAY, hour_index().alias("hour_index"), "infohash"
            )
        )

    def result(self) -> DataFrame:
        return self._sessions.read().select(
            "peeruid", *session_span_columns(), "torrents"
        )

    def _apply(self, batch: Stored, version: int) -> None:
        """Recompute sessions for each peer in the batch, limited to the time range the batch can affect."""
        insert_unseen_rows(self._seen, batch.rows, batch, version)
        batch_ranges = write_scratch_table(
            batch.rows.groupBy("peeruid").agg(
                F.min("hour_index").alias("first"), F.max("hour_index").alias("last")
            ),
            earliest=F.min("first"),
            buckets=F.collect_set(self._buckets.of_row()),
        )
        # A session's end never decreases, so this filter can be pushed down before row versions are resolved.
        is_recent = F.col("end") >= batch_ranges.metrics["earliest"] - self._gap
        recent_sessions = self._sessions.read(
            version, where=is_recent, buckets=set(batch_ranges.metrics["buckets"])
        )
        is_within_gap = (F.col("end") >= F.col("first") - self._gap) & (
            F.col("start") <= F.col("last") + self._gap
        )
        affected_sessions = write_scratch_table(
            recent_sessions.join(batch_ranges.rows, "peeruid").filter(is_within_gap)
        )

        rebuild_ranges = (
            batch_ranges.rows.union(
                affected_sessions.rows.select("peeruid", "start", "end")
            )
            .groupBy("peeruid")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        )
        # Every sighting in a rebuild range is from this batch or an affected session, so only those dates are read.
        days = F.sequence(
            *(
                F.floor(F.col(bound) / HOURS_PER_DAY).cast("int")
                for bound in ("start", "end")
            )
        )
        session_dates = affected_sessions.rows.select(
            F.explode(days).alias("day")
        ).select(collect_distinct_dates(F.date_from_unix_date("day")))
        dates = Dates([*batch.metrics["dates"], *session_dates.first()[0]])
        sightings = repartition_by_keys(
            self._seen.read(dates=lambda date: date in dates), "peeruid"
        )
        sightings = sightings.join(rebuild_ranges.hint("merge"), "peeruid")
        rebuilt_sessions = self._sessions_of(
            sightings.filter("hour_index BETWEEN first AND last")
        )
        previous_sessions = affected_sessions.rows.selectExpr(
            "peeruid", "start", "end AS previous_end"
        )
        changes = rebuilt_sessions.join(
            previous_sessions, self._sessions.key, "full"
        ).withColumn(DELETED, F.col("end").isNull())
        self._sessions.commit(
            version, changes.withColumn("end", F.coalesce("end", "previous_end"))
        )
        batch_ranges.discard()
        affected_sessions.discard()

    def _sessions_of(self, sightings: DataFrame) -> DataFrame:
        """Aggregate sightings into sessions. Input already partitioned by peer needs no further shuffle."""
        return (
            with_session_start(sightings, ["peeruid"], self._gap)
            .groupBy("peeruid", "start")
            .agg(
                F.max("hour_index").alias("end"),
                F.count_distinct("infohash").alias("torrents"),
            )
        )


class CapAlerts(StreamJob):
    """Maintain one alert per peer and day above the cap, with its ``torrents`` count and ``crossed_hour``.

    An alert is inserted by the batch in which the peer first exceeds the cap and updated by later batches.
    """

    def __init__(
        self, spark: SparkSession, out: str, cap: int = DEFAULT_CAP, **options: Any
    ):
        super().__init__(spark, out, **options)
        self._cap = cap
        self._joins = self._table(
            "joins",
            "peeruid string, date date, infohash string, hour int",
            *PEER_DAY,
            "infohash",
        )
        self._alerts = self._table(
            "alerts",
            "peeruid string, date date, torrents bigint, crossed_hour int",
            *PEER_DAY,
        )

    def start(self, sightings: DataFrame) -> StreamingQuery:
        """Start the streaming query on ``sightings``, storing the earliest hour per peer, day and torrent."""
        return self._start(
            filter_valid_sightings(sightings, "hour").select(*self._joins.key, "hour")
        )

    def result(self) -> DataFrame:
        return split_date(self._alerts.read())

    def _apply(self, batch: Stored, version: int) -> None:
        existing_joins = self._joins.read(
            version, dates=build_date_predicate(batch)
        ).withColumnRenamed("hour", "known_hour")
        batch_joins = (
            repartition_by_keys(batch.rows, *self._joins.key)
            .groupBy(*self._joins.key)
            .agg(F.min("hour").alias("hour"))
        )
        upserts = batch_joins.join(existing_joins, self._joins.key, "left").filter(
            "known_hour IS NULL OR hour < known_hour"
        )
        self._joins.commit(version, upserts)
        # Prefilter on row count: only the few peers with more stored rows than the cap can have exceeded it.
        candidates = (
            self._joins.stored_keys(build_date_predicate(batch))
            .groupBy(*PEER_DAY)
            .count()
            .filter(F.col("count") > self._cap)
        )
        candidates = write_scratch_table(candidates.drop("count"))
        batch_candidates = write_scratch_table(
            attach(
                batch.rows.select(*PEER_DAY), candidates.rows, PEER_DAY, "left_semi"
            ).distinct(),
            candidates,
        )
        candidate_joins = self._joins.read(
            matching=batch_candidates.rows, dates=build_date_predicate(batch)
        )
        running_total = F.sum("count").over(
            Window.partitionBy(*PEER_DAY).orderBy("hour")
        )
        alerts = (
            candidate_joins.groupBy(*PEER_DAY, "hour")
            .count()
            .withColumn("so_far", running_total)
            .filter(F.col("so_far") > self._cap)
            .groupBy(*PEER_DAY)
            .agg(F.max("so_far").alias("torrents"), F.min("hour").alias("crossed_hour"))
        )
        self._alerts.commit(version, alerts)
        batch_candidates.discard()
