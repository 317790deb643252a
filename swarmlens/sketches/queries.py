"""Approximate query entry points with default settings. Each accepts a directory of tables or a ``Crawl``."""

from pyspark.sql import DataFrame, SparkSession

from swarmlens.functions.dates import split_date
from swarmlens.operators.similarity import probably_similar_sets
from swarmlens.plans.sightings import DEFAULT_CAP, PEER_DAY, get_audiences, memberships
from swarmlens.sketches.audience import add_daily_sketches, roll_up
from swarmlens.sketches.heavy_pairs import find_heavy_pairs
from swarmlens.sketches.swarm_sizes import compute_size_quantiles
from swarmlens.sources.crawl import Crawl, Source
from swarmlens.workspace import new_scratch_path


def approx_audience_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct peers per country by day, by month and overall, from persisted daily sketches."""
    return roll_up(
        add_daily_sketches(Crawl.of(spark, source), new_scratch_path(spark, "sketches"))
    )


def approx_swarm_size_quantiles(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Estimate the median and upper percentiles of each day's swarm sizes."""
    return split_date(compute_size_quantiles(Crawl.of(spark, source), cap))


def approx_similar_torrents(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Find torrent pairs with at least two common peers and Jaccard similarity >= 0.25. A few may be missed."""
    members = get_audiences(Crawl.of(spark, source), cap)
    pairs = probably_similar_sets(
        members, "infohash", "peeruid", min_common=2, min_jaccard=0.25, miss_rate=0.05
    )
    return pairs.withColumnRenamed("common", "common_peers")


def approx_heavy_torrent_pairs(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Find torrent pairs that account for at least 1/5000 of the total edge weight across the crawl."""
    return find_heavy_pairs(
        memberships(Crawl.of(spark, source), cap), PEER_DAY, "infohash"
    )
