"""Network queries with default settings, run on a table directory or a crawl. Files are written to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swarmlens.functions.dates import DAY_FIELDS, split_date
from swarmlens.networks import cooccurrence, suite
from swarmlens.operators.projection import project_weighted
from swarmlens.plans.sightings import DEFAULT_CAP, memberships
from swarmlens.plans.swarms import (
    count_peers_by_location,
    join_torrent_sizes,
    with_swarm_peers,
)
from swarmlens.sources.crawl import Crawl, Source
from swarmlens.sources.edge_files import EdgeTree
from swarmlens.sources.tables import Table
from swarmlens.workspace import new_scratch_path

ORDER_LINES = Table("lineitem", "l_orderkey bigint, l_suppkey bigint, l_partkey bigint")


def daily_network_suite(
    spark: SparkSession,
    source: Source,
    date: str = "2016-02-29",
    cap: int = DEFAULT_CAP,
) -> DataFrame:
    """Write the six nightly networks for one day and return their sizes."""
    return suite.write_daily_suite(
        Crawl.of(spark, source), date, new_scratch_path(spark, "suite"), cap=cap
    )


def torrent_network_monthly(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Build the monthly torrent network, including a fractional weight that discounts highly active peers."""
    return cooccurrence.monthly_torrent_network(Crawl.of(spark, source), cap)


def rolling_week_country_network(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Build the country network over a rolling seven-day window to smooth out daily noise."""
    return split_date(
        cooccurrence.build_rolling_country_network(Crawl.of(spark, source), cap)
    )


def as_roaming_network(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Return the AS pairs between which peers move within a day."""
    return cooccurrence.build_roaming_network(Crawl.of(spark, source), cap)


def swarm_memberships(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Return each daily swarm's distinct peers within the cap. This is the input to the torrent network."""
    members = memberships(Crawl.of(spark, source), cap)
    return split_date(members.select("date", "infohash", "peeruid"))


def swarm_as_peers(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Count peers per AS and daily swarm for torrents in the catalog. This is the input to the traffic estimate."""
    crawl = Crawl.of(spark, source)
    swarms = join_torrent_sizes(count_peers_by_location(crawl, cap, "asnumber"), crawl)
    return split_date(
        swarms.select(
            "date", "infohash", "asnumber", "peers", "swarm_peers", "size_gib"
        )
    )


def swarm_country_peers(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Return each country's peer count and share per daily swarm. This is the input to the country networks."""
    swarms = with_swarm_peers(
        count_peers_by_location(Crawl.of(spark, source), cap, "country")
    )
    return split_date(
        swarms.withColumn("share", F.col("peers") / F.col("swarm_peers")).drop(
            "swarm_peers"
        )
    )


def generic_pair_projection(spark: SparkSession, source: Source) -> DataFrame:
    """Apply the three network weighting schemes to order line items, linking suppliers by shared orders."""
    return project_weighted(
        Crawl.of(spark, source).table(ORDER_LINES),
        "l_orderkey",
        "l_suppkey",
        "l_partkey",
    )
