"""Incrementally updated networks. Each batch computes edge changes only for its own peers, swarms or lines."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swarmlens.functions.dates import (
    collect_distinct_dates,
    with_date_column,
    split_date,
)
from swarmlens.ingest.edge_lines import (
    filter_invalid_lines,
    parse_edge_lines,
    to_undirected,
    filter_valid_lines,
)
from swarmlens.networks.traffic import traffic_edges
from swarmlens.operators.joins import attach, prevent_broadcast
from swarmlens.operators.pairs import generate_pairs
from swarmlens.plans.catalog import get_sizes_in_gib
from swarmlens.plans.sightings import (
    DEFAULT_CAP,
    PEER_DAY,
    admissions,
    filter_valid_sightings,
)
from swarmlens.plans.swarms import with_swarm_peers
from swarmlens.sources.changes import read_changed_files
from swarmlens.sources.crawl import Crawl
from swarmlens.sources.periods import Dates
from swarmlens.sources.versioned import DELETED, BucketSpec, VersionedTable
from swarmlens.streaming.job import (
    DEFAULT_BUCKETS,
    StreamJob,
    upsert_increments,
    build_date_predicate,
    insert_unseen_rows,
    union_with_new_flag,
)
from swarmlens.workspace import Stored, repartition_by_keys, write_scratch_table


class LiveTorrentNetwork(StreamJob):
    """Maintains the daily torrent network, applying the cap to the torrent counts seen in the stream so far.

    A peer contributes edges until it exceeds the cap for a day. All its contributions for that day are then retracted.
    """

    def __init__(
        self, spark: SparkSession, out: str, cap: int = DEFAULT_CAP, **options: Any
    ):
        super().__init__(spark, out, **options)
        self._cap = cap
        self._memberships = self._table(
            "memberships", "peeruid string, date date, infohash string"
        )
        self._edges = self._table(
            "edges",
            "date date, src string, dst string, weight bigint",
            "date",
            "src",
            "dst",
        )

    def start(self, sightings_df: DataFrame) -> StreamingQuery:
        """Start the query on a stream of sightings."""
        return self._start(
            filter_valid_sightings(sightings_df).select(*PEER_DAY, "infohash")
        )

    def result(self) -> DataFrame:
        return split_date(self._edges.read())

    def _apply(self, batch: Stored, version: int) -> None:
        new_df = insert_unseen_rows(self._memberships, batch.rows, batch, version)
        memberships_df = repartition_by_keys(
            union_with_new_flag(
                self._memberships.read(version, dates=build_date_predicate(batch)),
                new_df,
            ),
            *PEER_DAY,
        )
        window = Window.partitionBy(*PEER_DAY)
        count = F.count("*").over(window)
        previous_count = F.count_if(~F.col("is_new")).over(window)
        sign = (
            F.when(count == previous_count, 0)
            .when(count <= self._cap, 1)
            .when(previous_count <= self._cap, -1)
        )
        # Add new pairs for peers within the cap, and retract existing pairs for peers that just exceeded it.
        # In both cases, at most `cap` torrents are paired per peer and day.
        eligible_df = memberships_df.withColumn("sign", sign).filter(
            "sign = 1 OR sign = -1 AND NOT is_new"
        )
        increments_df = (
            generate_pairs(
                eligible_df,
                PEER_DAY,
                "infohash",
                carry=["is_new"],
                constants=["sign"],
                few_nodes=True,
            )
            .filter("sign = -1 OR src_is_new OR dst_is_new")
            .groupBy(*self._edges.key)
            .agg(F.sum("sign").alias("weight"))
        )
        upsert_increments(
            self._edges,
            increments_df,
            build_date_predicate(batch),
            version,
            delete_if="weight = 0",
        )


class LiveAsTraffic(StreamJob):
    """Maintains daily inter-AS traffic. ``open_crawl`` provides each batch with the current activity feed and catalog.

    A new peer changes the weight of every pair in its swarm but doesn't affect other swarms. Each batch therefore
    retracts the previous contributions of the affected swarms and adds their updated contributions.

    Daily activity counts usually arrive after the sightings, so memberships that the feed doesn't admit stay pending.
    Each batch rechecks the pending memberships for its own dates and for any dates in new or modified feed files,
    however old. :meth:`finish` does the same without a batch. The feed is checked in full only if it isn't file-based.
    """

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        open_crawl: Callable[[], Crawl],
        cap: int = DEFAULT_CAP,
        **options: Any,
    ):
        super().__init__(spark, out, **options)
        self._open_crawl = open_crawl
        self._cap = cap
        key_ddl = "date date, infohash string, asnumber int"
        self._swarms = self._table(
            "swarms",
            f"{key_ddl}, peers bigint, size_gib double",
            "date",
            "infohash",
            "asnumber",
        )
        self._memberships = self._table("memberships", f"{key_ddl}, peeruid string")
        self._waiting = self._table(
            "waiting", f"{key_ddl}, peeruid string", *self._swarms.key, "peeruid"
        )
        self._edges = self._table(
            "edges", "date date, src int, dst int, weight double", "date", "src", "dst"
        )

    def start(self, sightings_df: DataFrame) -> StreamingQuery:
        """Start the query on a stream of sightings."""
        return self._start(
            filter_valid_sightings(sightings_df, "asnumber").select(*self._waiting.key)
        )

    def result(self) -> DataFrame:
        return split_date(self._edges.read())

    def finish(self) -> None:
        """Add the peers whose feed rows arrived after the last batch. Safe to call repeatedly between runs."""
        if _get_latest_version(self._memberships) > _get_latest_version(self._edges):
            raise RuntimeError(
                "a batch was stopped halfway; start the stream once more before finishing it"
            )
        self._resume_finish()
        if self._edges.versions():
            self._admit(
                self._waiting.read().limit(0),
                _get_latest_version(self._edges) + 1,
                self._finishes() + 1,
            )

    def _apply(self, batch: Stored, version: int) -> None:
        self._resume_finish()
        finish_count = self._finishes()
        version += finish_count
        self._admit(
            insert_unseen_rows(self._memberships, batch.rows, batch, version),
            version,
            finish_count,
        )

    def _finishes(self) -> int:
        """Return the number of versions used by :meth:`finish`. Later batch versions are offset by this amount."""
        return self._waiting.note().get("finishes", 0)

    def _resume_finish(self) -> None:
        """Complete an interrupted :meth:`finish`, which checkpoint recovery doesn't replay."""
        if (version := _get_latest_version(self._waiting)) > max(
            _get_latest_version(self._memberships), _get_latest_version(self._edges)
        ):
            self._admit(self._waiting.read().limit(0), version, self._finishes())

    def _admit(self, new_df: DataFrame, version: int, finish_count: int) -> None:
        """Admit eligible memberships and update the affected swarms and edges.

        The feed and catalog may change before a replay, so each step builds on the previous step's committed output.
        """
        crawl = self._open_crawl()
        metadata = (
            self._waiting.note()
            if _get_latest_version(self._waiting) == version
            else self._scope(new_df, crawl, finish_count)
        )
        changes = self._check(
            new_df, crawl.during(Dates(metadata["dates"])), version, metadata
        )

        affected_df = changes.rows.select("date", "infohash").distinct()
        previous_swarms = write_scratch_table(
            self._swarms.read(
                version, matching=affected_df, dates=build_date_predicate(changes)
            )
        )
        counts_df = previous_swarms.rows.drop("size_gib").union(
            changes.rows.filter("peers > 0")
        )
        totals_df = counts_df.groupBy(*self._swarms.key).agg(
            F.sum("peers").alias("peers")
        )
        self._swarms.commit(
            version,
            attach(totals_df, get_sizes_in_gib(crawl.torrents), ["infohash"], "left"),
        )
        updated_df = self._swarms.added_by(version, build_date_predicate(changes))

        # Retract each swarm's previous state by treating it as a separate swarm with a negative torrent size.
        states_df = updated_df.withColumn("sign", F.lit(1)).union(
            previous_swarms.rows.withColumn("sign", F.lit(-1))
        )
        signed_df = states_df.withColumns(
            {
                "infohash": F.struct("infohash", "sign"),
                "size_gib": F.expr("sign * size_gib"),
            }
        )
        increments_df = traffic_edges(
            with_swarm_peers(signed_df.filter("size_gib IS NOT NULL"))
        )
        upsert_increments(
            self._edges, increments_df, build_date_predicate(changes), version
        )
        previous_swarms.discard()
        changes.discard()

    def _scope(
        self, new_df: DataFrame, crawl: Crawl, finish_count: int
    ) -> dict[str, Any]:
        """Build commit metadata with the ``dates`` to check and the ``feed`` file listing they are checked against."""
        changed_df, file_listing = read_changed_files(
            crawl.activity, self._waiting.note().get("feed", {})
        )
        recheck_df = with_date_column(
            changed_df.filter(Dates(self._waiting.dates()).condition())
        )
        dates = (
            new_df.select("date")
            .union(recheck_df.select("date"))
            .agg(collect_distinct_dates())
            .first()[0]
        )
        return {"dates": dates, "feed": file_listing, "finishes": finish_count}

    def _check(
        self, new_df: DataFrame, crawl: Crawl, version: int, metadata: dict[str, Any]
    ) -> Stored:
        """Update pending memberships and return the count of newly admitted ``peers`` per affected swarm and AS."""

        def read_pending(before: int) -> DataFrame:
            return self._waiting.read(before, dates=lambda date: date in crawl.period)

        candidates_df = new_df.selectExpr("*", "true AS is_new").union(
            read_pending(version).selectExpr("*", "false")
        )
        admitted_df = (
            admissions(crawl, self._cap).distinct().withColumn(DELETED, F.lit(True))
        )
        flagged_df = attach(
            candidates_df, prevent_broadcast(admitted_df), PEER_DAY, "left"
        ).fillna({DELETED: False})
        self._waiting.commit(
            version, flagged_df.filter(F.col("is_new") != F.col(DELETED)), metadata
        )

        # Admitted peers are the candidates minus those still pending.
        deltas_df = candidates_df.selectExpr(
            *self._swarms.key, "is_new", "1 AS peers"
        ).union(read_pending(version + 1).selectExpr(*self._swarms.key, "false", "-1"))
        changes_df = deltas_df.groupBy(*self._swarms.key).agg(
            F.bool_or("is_new").alias("is_new"), F.sum("peers").alias("peers")
        )
        return write_scratch_table(
            changes_df.filter("is_new OR peers > 0").drop("is_new"),
            dates=collect_distinct_dates(),
        )


class LiveEdgeMerge(StreamJob):
    """Merges all edge files seen so far into one undirected graph, with ``weight, max_weight, lines`` per edge.

    Edges are hash-partitioned into ``buckets``, and each batch reads only the buckets containing its own edges.
    """

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        *,
        buckets: int = DEFAULT_BUCKETS,
        **options: Any,
    ):
        super().__init__(spark, out, **options)
        schema = (
            "src bigint, dst bigint, weight double, max_weight double, lines bigint"
        )
        self._buckets = BucketSpec(["src", "dst"], buckets)
        self._edges = self._table("edges", schema, "src", "dst", buckets=self._buckets)
        self._quarantine = self._table(
            "quarantine", "path string, line string, reason string"
        )

    def start(self, lines_df: DataFrame) -> StreamingQuery:
        """Start the query on a stream of ``path, line`` rows."""
        return self._start(parse_edge_lines(lines_df))

    def result(self) -> DataFrame:
        return self._edges.read()

    def quarantined(self) -> DataFrame:
        """Return the invalid lines seen so far, with their ``path`` and ``reason``."""
        return self._quarantine.read()

    def _apply(self, batch: Stored, version: int) -> None:
        self._quarantine.commit(version, filter_invalid_lines(batch.rows))
        incoming_df = to_undirected(filter_valid_lines(batch.rows)).selectExpr(
            "src", "dst", "weight", "weight", "1L"
        )
        bucket_ids = set(
            incoming_df.agg(F.collect_set(self._buckets.of_row())).first()[0]
        )
        existing_df = self._edges.read(
            version,
            matching=incoming_df.select("src", "dst").distinct(),
            buckets=bucket_ids,
        )
        totals_df = (
            existing_df.union(incoming_df)
            .groupBy("src", "dst")
            .agg(
                F.sum("weight").alias("weight"),
                F.max("max_weight").alias("max_weight"),
                F.sum("lines").alias("lines"),
            )
        )
        self._edges.commit(version, totals_df)


def _get_latest_version(table: VersionedTable) -> int:
    return max(table.versions(), default=-1)
