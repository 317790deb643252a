"""Immutable hourly traffic graphs, published once when each hourly window closes."""

import datetime
import time
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swarmlens.functions.dates import (
    HOURS_PER_DAY,
    with_date_column,
    hour_index,
    split_date,
)
from swarmlens.networks.traffic import leecher_traffic
from swarmlens.operators.joins import attach, prevent_broadcast
from swarmlens.plans.sightings import DEFAULT_CAP, PEER_DAY, filter_valid_sightings
from swarmlens.sources.crawl import Crawl
from swarmlens.sources.periods import Dates
from swarmlens.streaming.job import StreamJob
from swarmlens.workspace import Stored

_SIGHTINGS_SCHEMA = "infohash string, peeruid string, asnumber int, country string, date date, hour int, hour_index bigint"
_MIN_HOUR_INDEX = -(2**31)
_EPOCH = datetime.date(1970, 1, 1)


class ClosedHourGraphs(StreamJob):
    """Publishes each hour's leecher-adjusted traffic once event time is ``grace_hours`` past the end of the hour.

    Sightings that arrive after their hour has closed are routed to :meth:`too_late`. A Spark watermark would drop
    them silently. It also tracks the maximum event time, so one bad timestamp could close all upcoming hours.

    Instead, the current event time is estimated from all open hours, regardless of batch boundaries. An hour is
    considered only if it has at least ``quorum`` distinct peers and isn't in the future. These hours are split into
    segments at gaps of more than ``max_gap_hours``, and the estimate is the peer-weighted ``clock_quantile`` of the
    segment with the most peers. Rows ahead of the estimate are buffered until their hour closes or :meth:`finish`
    is called. A closed hour never reopens.

    ``open_crawl`` provides each batch with the current activity feed, catalog and tracker reports. An on-time
    sighting is routed to :meth:`unreported` if its peer is still missing from that day's feed when its hour closes.
    """

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        open_crawl: Callable[[], Crawl],
        cap: int = DEFAULT_CAP,
        *,
        grace_hours: int = 24,
        quorum: int = 5,
        max_gap_hours: int = 24,
        clock_quantile: float = 0.95,
        interval: str | None = None,
    ):
        super().__init__(spark, out, interval=interval)
        self._open_crawl = open_crawl
        self._cap = cap
        self._grace_hours = grace_hours
        self._quorum = quorum
        self._max_gap_hours = max_gap_hours
        self._clock_quantile = clock_quantile
        self._in_time = self._table("in_time", _SIGHTINGS_SCHEMA)
        self._too_late = self._table("too_late", _SIGHTINGS_SCHEMA)
        self._unreported = self._table("unreported", _SIGHTINGS_SCHEMA)
        self._graphs = self._table(
            "graphs", "date date, hour int, src int, dst int, weight double"
        )

    def start(self, sightings_df: DataFrame) -> StreamingQuery:
        """Start the query on a stream of sightings, dropping those without a known AS or hour."""
        return self._start(
            filter_valid_sightings(sightings_df, "asnumber", "hour").withColumn(
                "hour_index", hour_index()
            )
        )

    def finish(self) -> None:
        """Close and publish all open hours. Call this once the input has ended and has been fully processed."""
        published_version = max(self._graphs.versions(), default=-1)
        if max(self._too_late.versions(), default=-1) > published_version:
            raise RuntimeError(
                "a batch was stopped halfway; start the stream once more before finishing it"
            )
        if open_hours := self._open_hours(published_version + 1):
            self._close(open_hours[-1][0], open_hours, published_version + 1)

    def result(self) -> DataFrame:
        return split_date(self._graphs.read())

    def too_late(self) -> DataFrame:
        """Return the sightings that arrived after their hour was closed."""
        return split_date(self._too_late.read().drop("hour_index"))

    def unreported(self) -> DataFrame:
        """Return the on-time sightings that were excluded because their peer wasn't in the activity feed yet."""
        incomplete_versions = set(self._unreported.versions()) - set(
            self._graphs.versions()
        )
        return split_date(
            self._unreported.read(
                where=~F.col("_version").isin(list(incomplete_versions))
            ).drop("hour_index")
        )

    def closed_through(self, before: int | None = None) -> int:
        """Return the last closed hour, in hours since the Unix epoch."""
        return self._graphs.note(before).get("closed_through", _MIN_HOUR_INDEX)

    def _apply(self, batch: Stored, version: int) -> None:
        # Odd versions are reserved for finish(), which can run between any two batches.
        version *= 2
        is_late = F.col("hour_index") <= self.closed_through(version)
        self._too_late.commit(version, batch.rows.filter(is_late))
        self._in_time.commit(version, batch.rows.filter(~is_late))
        open_hours = self._open_hours(version)
        self._close(
            self._clock(open_hours) - self._grace_hours - 1, open_hours, version
        )

    def _open_hours(self, version: int) -> list[tuple[int, int]]:
        """Return sorted (hour index, distinct peer count) pairs for the hours that were open before ``version``."""
        last_closed_hour = self.closed_through(version)
        on_time_df = self._in_time.read(
            dates=lambda date: (date - _EPOCH).days >= last_closed_hour // HOURS_PER_DAY
        )
        counts_df = (
            on_time_df.filter(F.col("hour_index") > last_closed_hour)
            .groupBy("hour_index")
            .agg(F.count_distinct("peeruid"))
        )
        return sorted(map(tuple, counts_df.collect()))

    def _clock(self, open_hours: Sequence[tuple[int, int]]) -> int:
        # Crawl timestamps have no time zone, so they may be up to a day ahead of the system clock.
        max_valid_hour = time.time() / 3600 + HOURS_PER_DAY
        segments: list[dict[int, int]] = []
        previous_hour = _MIN_HOUR_INDEX
        for hour, peer_count in open_hours:
            if peer_count >= self._quorum and hour <= max_valid_hour:
                if hour - previous_hour > self._max_gap_hours:
                    segments.append({})
                segments[-1][hour], previous_hour = peer_count, hour
        largest = max(segments, key=lambda segment: sum(segment.values()), default={})
        threshold = self._clock_quantile * sum(largest.values())
        return next(
            (
                hour
                for hour, total in zip(largest, accumulate(largest.values()))
                if total >= threshold
            ),
            _MIN_HOUR_INDEX,
        )

    def _close(
        self, cutoff_hour: int, open_hours: Sequence[tuple[int, int]], version: int
    ) -> None:
        last_closed_hour = self.closed_through(version)
        dates = Dates(
            _EPOCH + datetime.timedelta(hour // HOURS_PER_DAY)
            for hour, _ in open_hours
            if hour <= cutoff_hour
        )
        is_closing = F.col("hour_index").between(last_closed_hour + 1, cutoff_hour)
        closing_df = self._in_time.read(
            where=is_closing, dates=lambda date: date in dates
        )
        crawl = self._open_crawl().during(dates)
        reported_df = prevent_broadcast(
            with_date_column(crawl.activity).select(*PEER_DAY)
        )
        self._unreported.commit(
            version, attach(closing_df, reported_df, PEER_DAY, "left_anti")
        )
        # The feed may gain rows before a replay. Sightings already committed as unreported must stay excluded.
        unreported_df = (
            self._unreported.added_by(version, lambda date: date in dates)
            .select(*PEER_DAY)
            .distinct()
        )
        if self._cap is None:
            crawl = crawl.replacing(
                sightings=split_date(
                    attach(closing_df, unreported_df, PEER_DAY, "left_anti")
                )
            )
        else:
            # Filter the feed instead: it has far fewer and narrower rows than the sightings, and applying the
            # cap excludes any peer missing from it.
            activity_df = attach(
                with_date_column(crawl.activity), unreported_df, PEER_DAY, "left_anti"
            )
            crawl = crawl.replacing(
                sightings=split_date(closing_df), activity=split_date(activity_df)
            )
        graphs_df = leecher_traffic(crawl, self._cap, range(HOURS_PER_DAY))
        self._graphs.commit(
            version, graphs_df, {"closed_through": max(last_closed_hour, cutoff_hour)}
        )
