"""Reports on network structure and how it varies over time and with the cap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swarmlens.functions.dates import with_date_column
from swarmlens.networks.cooccurrence import as_links
from swarmlens.operators.joins import attach
from swarmlens.operators.pairs import symmetrize_edges, generate_pairs
from swarmlens.operators.ranking import with_running_total
from swarmlens.plans.sightings import (
    DEFAULT_CAP,
    PEER_DAY,
    Cap,
    memberships,
    within_cap,
)
from swarmlens.plans.swarms import count_peers_by_location
from swarmlens.sources.crawl import Crawl
from swarmlens.workspace import materialize

SWEEP_CAPS = (1, 2, 5, 10, 50, 1000)

# Prevents floating-point summation order from changing the result when a cumulative share equals the threshold.
_SUM_TOLERANCE = 1e-12


def sweep_caps(crawl: Crawl, caps: Sequence[int] = SWEEP_CAPS) -> DataFrame:
    """Compute the peer, torrent and edge counts and total weight of the daily country network for each cap.

    Anything eligible under one cap is also eligible under a larger one. Each peer, swarm and pair is therefore
    computed once with its minimum required cap (``needs``), and only the final aggregation differs by cap.
    """
    caps = sorted(set(caps))
    min_cap = F.min("needs").alias("needs")
    activity = with_date_column(
        crawl.activity.filter(within_cap(caps[-1]))
    ).withColumnRenamed("shared", "needs")
    members = materialize(
        attach(
            memberships(crawl, None, "country"),
            activity.groupBy(*PEER_DAY).agg(min_cap),
            PEER_DAY,
        )
    )

    def count_within_cap(cap: int) -> Column:
        return F.count_if(F.col("needs") <= cap)

    def count_daily_distinct(column: str, alias: str) -> DataFrame:
        min_caps = members.groupBy("date", column).agg(min_cap)
        return min_caps.groupBy("date").agg(
            F.array(*map(count_within_cap, caps)).alias(alias)
        )

    swarms = members.groupBy("date", "infohash", "country").agg(min_cap)
    weight_cols = {cap: f"weight_{cap}" for cap in caps}
    network_stats = (
        generate_pairs(swarms, ["infohash", "date"], "country", carry=["needs"])
        .withColumn("needs", F.greatest("src_needs", "dst_needs"))
        .groupBy("date", "src", "dst")
        .agg(*(count_within_cap(cap).alias(name) for cap, name in weight_cols.items()))
        .groupBy("date")
        .agg(
            F.array(
                *(F.count_if(F.col(name) > 0) for name in weight_cols.values())
            ).alias("edges"),
            F.array(*map(F.sum, weight_cols.values())).alias("total_weight"),
        )
    )
    metric_cols = ["peers", "torrents", "edges", "total_weight"]
    return (
        count_daily_distinct("peeruid", "peers")
        .join(count_daily_distinct("infohash", "torrents"), "date")
        .join(network_stats, "date", "left")
        .select("*", F.posexplode(F.lit(caps)).alias("index", "max_torrents"))
        .selectExpr(
            "max_torrents",
            "date",
            *(f"coalesce({name}[index], 0) AS {name}" for name in metric_cols),
        )
        .filter("peers > 0")
    )


def compute_link_churn(crawl: Crawl, cap: Cap = DEFAULT_CAP) -> DataFrame:
    """Count the AS links ``kept``, ``added`` and ``dropped`` on each date relative to the previous calendar day."""
    previous_link_date = F.lag("date").over(
        Window.partitionBy("src", "dst").orderBy("date")
    )
    daily_counts = (
        as_links(crawl, cap)
        .withColumn("is_kept", F.datediff("date", previous_link_date) == 1)
        .groupBy("date")
        .agg(F.count("*").alias("links"), F.count_if("is_kept").alias("kept"))
    )
    stack_expr = "stack(2, date, links, kept, 0L, date + 1, 0L, 0L, links) AS (date, links, kept, links_before)"
    day_over_day = (
        daily_counts.selectExpr(stack_expr)
        .groupBy("date")
        .sum()
        .toDF(*daily_counts.columns, "links_before")
    )
    return day_over_day.filter("links > 0").selectExpr(
        "date",
        "kept",
        "links - kept AS added",
        "links_before - kept AS dropped",
        "kept / (links + links_before - kept) AS stability",
    )


def summarize_networks(links: DataFrame) -> DataFrame:
    """Compute the size, density and degree assortativity of each daily network from ``date, src, dst`` edges.

    Negative assortativity means that high-degree nodes mostly link to low-degree nodes.
    """
    directed_edges = symmetrize_edges(
        materialize(links.select("date", "src", "dst")), "id", "neighbour"
    )
    degrees = directed_edges.groupBy("date", "neighbour").agg(
        F.count("*").alias("neighbour_degree")
    )
    nodes = (
        attach(directed_edges, degrees, ["date", "neighbour"])
        .groupBy("date", "id")
        .agg(
            F.count("*").alias("degree"),
            F.sum("neighbour_degree").alias("neighbour_degrees"),
        )
    )
    # Sum over both endpoints of every edge, using decimals because the correlation subtracts nearly equal products.
    degree = F.col("degree").cast("decimal(19, 0)")
    degree_stats = nodes.groupBy("date").agg(
        F.count("*").alias("nodes"),
        F.max("degree").alias("max_degree"),
        F.sum("degree").alias("ends"),
        F.sum(degree * degree).alias("x"),
        F.sum(degree * degree * degree).alias("xx"),
        F.sum(degree * F.col("neighbour_degrees")).alias("xy"),
    )
    return degree_stats.selectExpr(
        "date",
        "nodes",
        "ends DIV 2 AS edges",
        "max_degree",
        "ends / nodes / (nodes - 1) AS density",
        "try_divide(double(ends * xy - x * x), double(ends * xx - x * x)) AS assortativity",
    )


def compute_country_affinity(crawl: Crawl, cap: Cap = DEFAULT_CAP) -> DataFrame:
    """Compare each country pair's observed and expected co-occurrence in daily swarms.

    Large countries co-occur in most swarms, so raw weights hide affinities in language and content preference.
    ``expected`` is the number of common ``swarms`` if each country joined its swarms at random, and ``z_score`` is
    the excess over that in standard deviations of the hypergeometric distribution.
    """
    swarm_countries = materialize(
        count_peers_by_location(crawl, cap, "country").drop("peers")
    )
    swarm_counts = swarm_countries.groupBy("country").agg(
        F.count("*").cast("double").alias("reach")
    )
    total_swarms = swarm_countries.select(F.count_distinct("date", "infohash")).scalar()
    return (
        generate_pairs(
            attach(swarm_countries, swarm_counts, ["country"]),
            ["infohash", "date"],
            "country",
            carry=["reach"],
        )
        .groupBy("src", "dst", "src_reach", "dst_reach")
        .agg(F.count("*").alias("swarms"))
        .withColumn("n", total_swarms)
        .withColumn("expected", F.expr("src_reach * dst_reach / n"))
        .withColumn(
            "variance",
            F.expr(
                "try_divide(expected * (n - src_reach) * (n - dst_reach) / n, n - 1)"
            ),
        )
        .selectExpr(
            "src",
            "dst",
            "swarms",
            "expected",
            "try_divide(swarms - expected, sqrt(variance)) AS z_score",
        )
    )


def compute_weight_concentration(edges: DataFrame) -> DataFrame:
    """Measure how concentrated each daily network's weight is among its positive-weight ``links``.

    ``links_for_half`` and ``links_for_90`` are the fewest links that account for 50% and 90% of the total weight.
    For traffic networks, this is the number of peering agreements needed to offload that share from transit.
    """
    weight = F.col("weight")
    ranked = with_running_total(
        edges.filter(weight > 0), ["date"], [weight.desc(), "src", "dst"], weight
    )

    def count_links_for_share(share: float) -> Column:
        return (
            F.count_if(
                F.col("running") < (share - _SUM_TOLERANCE) * F.col("group_total")
            )
            + 1
        )

    area_under_lorenz_curve = F.avg(
        (F.col("running") - weight / 2) / F.col("group_total")
    )
    return ranked.groupBy("date").agg(
        F.count("*").alias("links"),
        F.sum(weight).alias("total_weight"),
        count_links_for_share(0.5).alias("links_for_half"),
        count_links_for_share(0.9).alias("links_for_90"),
        (2 * area_under_lorenz_curve - 1).alias("gini"),
    )
