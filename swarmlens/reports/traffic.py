"""Traffic model reports for network operators: locality, peering, billing and caching.

Only the link-level reports need AS pairs. The others are computed from per-swarm totals in linear time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swarmlens.functions.dates import HOURS_PER_DAY
from swarmlens.functions.traffic import exchanged_gib, external_gib
from swarmlens.networks.traffic import pair_traffic
from swarmlens.operators.pairs import symmetrize_edges
from swarmlens.operators.ranking import top_k
from swarmlens.plans.catalog import get_sizes_in_gib
from swarmlens.plans.sightings import DEFAULT_CAP, Cap, get_audiences, memberships
from swarmlens.plans.swarms import count_peers_by_location, join_torrent_sizes
from swarmlens.sources.crawl import Crawl
from swarmlens.workspace import materialize


def _get_as_swarms(crawl: Crawl, cap: Cap, hours: range | None = None) -> DataFrame:
    return join_torrent_sizes(
        count_peers_by_location(crawl, cap, "asnumber", hours), crawl
    )


def _order_by_gib_desc() -> Column:
    """Sort by ``gib`` descending, rounded to six decimals (about 1 KiB) so summation order doesn't affect ranks."""
    return F.round("gib", 6).desc()


def _kth_smallest(values: Column, size: Column, k: Column) -> Column:
    """Return the k-th smallest element of a small array after zero-padding it to ``size`` elements."""
    padding = F.array_repeat(F.lit(0), (size - F.size(values)).cast("int"))
    return F.element_at(F.sort_array(F.concat(values, padding)), k.cast("int"))


def compute_traffic_locality(crawl: Crawl, cap: Cap = DEFAULT_CAP) -> DataFrame:
    """Split each AS's daily download volume into intra-AS and inter-AS traffic."""
    peers = F.col("peers")
    volumes = (
        _get_as_swarms(crawl, cap)
        .groupBy("date", "asnumber")
        .agg(
            F.sum(F.col("size_gib") * peers).alias("demand_gib"),
            F.sum(exchanged_gib(peers, peers)).alias("local_gib"),
            F.sum(external_gib()).alias("external_gib"),
        )
    )
    return volumes.withColumn("local_share", F.try_divide("local_gib", "demand_gib"))


def top_partners(crawl: Crawl, cap: Cap = DEFAULT_CAP, count: int = 5) -> DataFrame:
    """Return each AS's top partners by traffic over all dates, as candidates for direct peering."""
    links = (
        pair_traffic(_get_as_swarms(crawl, cap))
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("gib"))
    )
    partners = symmetrize_edges(links, "asnumber", "partner")
    ranked = top_k(
        partners,
        ["asnumber"],
        [_order_by_gib_desc(), "partner"],
        count,
        total=F.sum("gib"),
    )
    return ranked.select(
        "asnumber",
        "rank",
        "partner",
        "gib",
        F.try_divide("gib", "total").alias("share"),
    )


def rank_torrents_by_link(
    crawl: Crawl, cap: Cap = DEFAULT_CAP, count: int = 3
) -> DataFrame:
    """Return the top torrents by traffic for each AS link, with the link's total as ``link_gib``.

    All dates for a torrent and link are in the same task, so each task aggregates and prunes before the shuffle.
    """
    pairs = pair_traffic(_get_as_swarms(crawl, cap), together=["infohash"])
    volumes = pairs.groupBy("_task", "src", "dst", "infohash").agg(
        F.sum("weight").alias("gib")
    )
    ranked = top_k(
        volumes,
        ["src", "dst"],
        [_order_by_gib_desc(), "infohash"],
        count,
        link_gib=F.sum("gib"),
    )
    return ranked.select("src", "dst", "rank", "infohash", "gib", "link_gib")


def rank_torrents_by_traffic(
    crawl: Crawl, cap: Cap = DEFAULT_CAP, count: int = 20
) -> DataFrame:
    """Return each day's top torrents by inter-AS traffic, with their share of the daily total."""
    swarms = (
        _get_as_swarms(crawl, cap)
        .groupBy("date", "infohash")
        .agg(F.count("*").alias("ases"), (F.sum(external_gib()) / 2).alias("gib"))
    )
    ranked = top_k(
        swarms, ["date"], [_order_by_gib_desc(), "infohash"], count, total=F.sum("gib")
    )
    return ranked.select(
        "date",
        "rank",
        "infohash",
        "ases",
        "gib",
        F.try_divide("gib", "total").alias("share"),
    )


def compute_peak_hours(crawl: Crawl, cap: Cap = DEFAULT_CAP) -> DataFrame:
    """Compute peak and 95th-percentile hourly inbound traffic per AS and month, as used in transit billing.

    Only ``hours`` in which the crawl observed a swarm are counted. An AS with no data for such an hour counts as 0.
    """
    hourly = materialize(
        _get_as_swarms(crawl, cap, range(HOURS_PER_DAY))
        .groupBy("date", "hour", "asnumber")
        .agg(F.sum(external_gib()).alias("gib"))
        .withColumns({"year": F.year("date"), "month": F.month("date")})
    )
    hours_per_month = hourly.groupBy("year", "month").agg(
        F.count_distinct("date", "hour").alias("hours")
    )
    loads = hourly.groupBy("year", "month", "asnumber").agg(
        F.collect_list("gib").alias("loads")
    )
    hours = F.col("hours")
    return loads.join(hours_per_month, ["year", "month"]).select(
        "year",
        "month",
        "asnumber",
        "hours",
        _kth_smallest(F.col("loads"), hours, hours).alias("peak_gib"),
        _kth_smallest(F.col("loads"), hours, F.expr("(95 * hours + 99) DIV 100")).alias(
            "p95_gib"
        ),
    )


def cache_savings(crawl: Crawl, cap: Cap = DEFAULT_CAP, count: int = 10) -> DataFrame:
    """Estimate each AS's savings from caching its top torrents, where only a torrent's first download is a miss."""
    demand = (
        get_audiences(crawl, cap, "asnumber")
        .groupBy("asnumber", "infohash")
        .agg(F.count("*").alias("peers"))
        .join(get_sizes_in_gib(crawl.torrents), "infohash")
    )
    size, peers = F.col("size_gib"), F.col("peers")
    cached = top_k(
        demand,
        ["asnumber"],
        [peers.desc(), "infohash"],
        count,
        demand_gib=F.sum(size * peers),
    )
    return cached.groupBy("asnumber").agg(
        F.count("*").alias("cached"),
        F.sum(size).alias("cache_gib"),
        F.sum(size * (peers - 1)).alias("saved_gib"),
        F.max("demand_gib").alias("demand_gib"),
    )


def detect_demand_spikes(
    crawl: Crawl, cap: Cap = DEFAULT_CAP, factor: float = 3, min_count: int = 10
) -> DataFrame:
    """Find days when an AS has at least ``min_count`` memberships and over ``factor`` times its prior-week median.

    A day is evaluated only if the crawl ran on all seven preceding days, so outages don't cause false positives.
    """
    window_days, median_rank = 7, 4
    demand = materialize(
        memberships(crawl, cap, "asnumber")
        .groupBy("date", "asnumber")
        .agg(F.count("*").alias("memberships"))
    )
    following_days = F.array(
        *(F.date_add("date", offset + 1) for offset in range(window_days))
    )
    crawl_dates = demand.select("date").distinct()
    coverage = (
        crawl_dates.select(F.explode(following_days).alias("date"))
        .groupBy("date")
        .count()
    )
    lookback_window = (
        Window.partitionBy("asnumber")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-window_days, -1)
    )
    return (
        demand.withColumn(
            "history", F.collect_list("memberships").over(lookback_window)
        )
        .withColumn(
            "baseline",
            _kth_smallest(F.col("history"), F.lit(window_days), F.lit(median_rank)),
        )
        .filter(
            (F.col("memberships") >= min_count)
            & (F.col("memberships") > factor * F.col("baseline"))
        )
        .join(coverage.filter(F.col("count") == window_days), "date", "left_semi")
        .drop("history")
    )
