"""Aggregate swarms (the peers of one torrent in one period) by location: ``asnumber`` or ``country``.

Aggregating first reduces even a torrent with a third of all sightings to one row per location and period, so a
swarm never has more rows than there are ASes or countries. A torrent still has a swarm in every period, so the join
with the catalog, which has no date key, must be able to split a skewed infohash across tasks.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swarmlens.functions.dates import is_in_hours
from swarmlens.functions.traffic import UNIT_BYTES
from swarmlens.operators.joins import attach, prevent_broadcast
from swarmlens.plans.catalog import get_sizes_in_gib
from swarmlens.plans.sightings import Cap, memberships
from swarmlens.plans.trackers import tracker_totals
from swarmlens.sources.crawl import Crawl


def get_period_columns(swarms: DataFrame) -> list[str]:
    """Return the columns that identify a graph's period: ``date``, plus ``hour`` for hourly swarms."""
    return [name for name in ("date", "hour") if name in swarms.columns]


def swarm_sizes(crawl: Crawl, cap: Cap) -> DataFrame:
    """Count the distinct peers per daily swarm across all locations, returning ``date, infohash, peers``."""
    return (
        memberships(crawl, cap)
        .groupBy("date", "infohash")
        .agg(F.count("*").alias("peers"))
    )


def count_peers_by_location(
    crawl: Crawl, cap: Cap, location_col: str, hours: range | None = None
) -> DataFrame:
    """Return ``date, infohash, <location_col>, peers``. A peer seen in two locations is counted in both.

    If ``hours`` is given, the result also has an ``hour`` column, with one swarm for each of those hours of the day.
    """
    if hours is None:
        members = memberships(crawl, cap, location_col)
    else:
        members = memberships(crawl, cap, location_col, "hour").filter(
            is_in_hours(hours)
        )
    return members.groupBy(*get_period_columns(members), "infohash", location_col).agg(
        F.count("*").alias("peers")
    )


def with_swarm_peers(peer_counts: DataFrame) -> DataFrame:
    """Add ``swarm_peers``, the sum of ``peers`` across each swarm's locations."""
    swarm_window = Window.partitionBy("infohash", *get_period_columns(peer_counts))
    return peer_counts.withColumn("swarm_peers", F.sum("peers").over(swarm_window))


def join_torrent_sizes(
    peer_counts: DataFrame, crawl: Crawl, unit_bytes: Mapping[str, int] = UNIT_BYTES
) -> DataFrame:
    """Add ``size_gib`` and ``swarm_peers``, dropping torrents that are missing from the catalog."""
    return with_swarm_peers(
        attach(peer_counts, get_sizes_in_gib(crawl.torrents, unit_bytes), ["infohash"])
    )


def join_tracker_totals(
    peer_counts: DataFrame, crawl: Crawl, unit_bytes: Mapping[str, int] = UNIT_BYTES
) -> DataFrame:
    """Like :func:`join_torrent_sizes`, but also add daily tracker totals and drop swarms without a usable report."""
    swarm_stats = tracker_totals(crawl.reports).join(
        get_sizes_in_gib(crawl.torrents, unit_bytes), "infohash"
    )
    return with_swarm_peers(
        peer_counts.join(prevent_broadcast(swarm_stats), ["infohash", "date"])
    )
