"""Reports on peer behaviour: sessions, retention, heavy sharers and similar peers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swarmlens.functions.dates import with_date_column, hour_index
from swarmlens.operators.joins import attach
from swarmlens.operators.sessions import (
    MAX_GAP_HOURS,
    session_span_columns,
    with_session_start,
)
from swarmlens.operators.similarity import similar_sets
from swarmlens.plans.sightings import (
    DEFAULT_CAP,
    PEER_DAY,
    Cap,
    get_audiences,
    memberships,
    filter_valid_sightings,
)
from swarmlens.sources.crawl import Crawl


def swarm_sessions(
    crawl: Crawl, cap: Cap = DEFAULT_CAP, max_gap_hours: int = MAX_GAP_HOURS
) -> DataFrame:
    """Return one row per peer session in a swarm, with its start, duration and number of hours with a sighting."""
    session_keys = ["peeruid", "infohash"]
    active_hours = memberships(crawl, cap, "hour").select(
        *session_keys, hour_index().alias("hour_index")
    )
    return (
        with_session_start(active_hours, session_keys, max_gap_hours)
        .groupBy(*session_keys, "start")
        .agg(F.max("hour_index").alias("end"), F.count("*").alias("seen_hours"))
        .select(*session_keys, *session_span_columns(), "seen_hours")
    )


def retention(crawl: Crawl) -> DataFrame:
    """Compute peer retention by ``cohort_date`` (the date first seen) and ``days_later`` (days since that date)."""
    peer_days = filter_valid_sightings(crawl.sightings).select(*PEER_DAY).distinct()
    return (
        peer_days.withColumn(
            "cohort_date", F.min("date").over(Window.partitionBy("peeruid"))
        )
        .groupBy("cohort_date", F.datediff("date", "cohort_date").alias("days_later"))
        .agg(F.count("*").alias("peers"))
        .withColumn(
            "cohort_peers", F.max("peers").over(Window.partitionBy("cohort_date"))
        )
        .withColumn("retention", F.col("peers") / F.col("cohort_peers"))
    )


def profile_heavy_sharers(crawl: Crawl, cap: int = DEFAULT_CAP) -> DataFrame:
    """Count, per AS, the peers excluded for exceeding the cap and the torrent pairs they would add."""
    heavy_peer_days = (
        with_date_column(crawl.activity.filter("shared >= 1"))
        .groupBy(*PEER_DAY)
        .agg((F.min("shared") > cap).alias("is_heavy"))
        .filter("is_heavy")
    )
    peer_days = (
        memberships(crawl, None, "asnumber").groupBy(*PEER_DAY, "asnumber").count()
    )
    heavy_torrent_count = F.when(F.col("is_heavy"), F.col("count"))
    return (
        attach(peer_days, heavy_peer_days, PEER_DAY, "left")
        .groupBy("asnumber")
        .agg(
            F.count_distinct(F.when(F.col("is_heavy"), F.col("peeruid"))).alias(
                "heavy_peers"
            ),
            F.count(heavy_torrent_count).alias("heavy_peer_days"),
            F.sum(heavy_torrent_count).alias("heavy_memberships"),
            (F.sum(heavy_torrent_count) / F.sum("count")).alias("membership_share"),
            F.expr("sum(count * (count - 1) DIV 2) FILTER (WHERE is_heavy)").alias(
                "pairs_avoided"
            ),
        )
        .filter("heavy_peer_days > 0")
    )


def find_similar_peers(
    crawl: Crawl, min_common: int = 5, min_jaccard: float = 0.5
) -> DataFrame:
    """Find all pairs of peers with similar torrent sets, which may indicate a common operator."""
    pairs = similar_sets(
        get_audiences(crawl, None), "peeruid", "infohash", min_common, min_jaccard
    )
    return pairs.withColumnRenamed("common", "common_torrents")
