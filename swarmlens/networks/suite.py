"""Nightly job that builds all networks for a completed day from one scan of its sightings and three projections."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.functions.dates import split_date
from swarmlens.functions.traffic import exchanged_gib, leecher_adjusted
from swarmlens.networks.cooccurrence import torrent_network, with_string_ids
from swarmlens.operators.projection import project
from swarmlens.plans.catalog import get_sizes_in_gib
from swarmlens.plans.sightings import (
    DEFAULT_CAP,
    admit,
    check_cap,
    filter_valid_sightings,
)
from swarmlens.plans.swarms import count_peers_by_location, with_swarm_peers
from swarmlens.plans.trackers import tracker_totals
from swarmlens.sources.crawl import Crawl
from swarmlens.sources.edge_files import EdgeTree
from swarmlens.sources.periods import DateLike, Dates, as_date
from swarmlens.workspace import write_scratch_table

SUITE = (
    "torrent_network",
    "country_network",
    "country_network_weighted",
    "as_network",
    "as_traffic",
    "as_traffic_leecher_daily",
)


def write_daily_suite(
    crawl: Crawl,
    date: DateLike,
    output_path: str,
    *,
    cap: int = DEFAULT_CAP,
    replace: bool = False,
) -> DataFrame:
    """Write each network in ``SUITE`` to ``<output_path>/<network>``, matching its standalone job's output.

    Arguments, inputs and output directories are validated before anything is written. Returns one summary row of
    ``network, nodes, edges, total_weight`` per network, with zeros for empty networks.
    """
    period = Dates(as_date(date))
    check_cap(cap)
    crawl.check()
    crawl = crawl.during(period)
    spark = crawl.sightings.sparkSession
    outputs = {
        name: EdgeTree(spark, f"{output_path}/{name}", cap, period) for name in SUITE
    }
    for output in outputs.values():
        output.check_writable(replace)

    # No network uses the hour, and most sightings are duplicates without it.
    daily_sightings = (
        filter_valid_sightings(crawl.sightings)
        .withColumn("hour", F.lit(None).cast("int"))
        .distinct()
    )
    eligible = write_scratch_table(admit(daily_sightings, crawl, cap))

    def write_networks(builder: Callable[[Crawl], DataFrame]) -> None:
        pairs = write_scratch_table(
            builder(crawl.replacing(sightings=split_date(eligible.rows)))
        )
        for name in filter(SUITE.__contains__, pairs.rows.columns):
            edges = pairs.rows.withColumn("weight", F.col(name)).dropna(
                subset=["weight"]
            )
            outputs[name].write(
                with_string_ids(edges) if name == "as_network" else edges,
                replace=replace,
            )
        pairs.discard()

    # Run the three independent projections concurrently, so each can use executors that the others leave idle.
    with ThreadPoolExecutor() as pool:
        builders = (
            _compute_torrent_weights,
            _compute_country_weights,
            _compute_as_weights,
        )
        for future in [
            pool.submit(inheritable_thread_target(spark)(write_networks), builder)
            for builder in builders
        ]:
            future.result()
    eligible.discard()

    written_edges = [
        output.read("string").withColumn("network", F.lit(name))
        for name, output in outputs.items()
    ]
    stats = describe_graphs(reduce(DataFrame.union, written_edges), ["network"]).drop(
        "min_weight"
    )
    networks = spark.range(1).select(F.explode(F.lit(list(SUITE))).alias("network"))
    return networks.join(stats, "network", "left").fillna(0)


def _compute_torrent_weights(eligible: Crawl) -> DataFrame:
    return torrent_network(eligible, None).withColumnRenamed(
        "weight", "torrent_network"
    )


def _compute_country_weights(eligible: Crawl) -> DataFrame:
    return project(
        count_peers_by_location(eligible, None, "country"),
        "infohash",
        "country",
        by=["date"],
        carry=["peers"],
        country_network=F.count("*"),
        country_network_weighted=F.sum(F.least("src_peers", "dst_peers")),
    )


def _compute_as_weights(eligible: Crawl) -> DataFrame:
    """Compute the co-occurrence and traffic weights for each AS pair.

    Both traffic weights are null if none of the pair's torrents is in the catalog. The leecher-adjusted weight
    is also null if none of those in the catalog has a tracker report.
    """
    swarms = (
        count_peers_by_location(eligible, None, "asnumber")
        .join(get_sizes_in_gib(eligible.torrents), "infohash", "left")
        .join(tracker_totals(eligible.reports), ["infohash", "date"], "left")
    )
    traffic_gib = exchanged_gib(F.col("src_peers"), F.col("dst_peers"))
    return project(
        with_swarm_peers(swarms),
        "infohash",
        "asnumber",
        by=["date"],
        carry=["peers"],
        constants=["swarm_peers", "size_gib", "leecher_factor"],
        as_network=F.count("*"),
        as_traffic=F.sum(traffic_gib),
        as_traffic_leecher_daily=F.sum(leecher_adjusted(traffic_gib)),
    )


def describe_graphs(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``nodes, edges, total_weight, min_weight`` for each graph in a single pass over its edges."""
    endpoints = edges.select(
        *group_cols, "weight", F.posexplode(F.array("src", "dst")).alias("end", "node")
    )
    is_source = F.col("end") == 0
    node_stats = endpoints.groupBy(*group_cols, "node").agg(
        F.count_if(is_source).alias("edges"),
        F.sum(F.when(is_source, F.col("weight"))).alias("total_weight"),
        F.min("weight").alias("min_weight"),
    )
    return node_stats.groupBy(*group_cols).agg(
        F.count("*").alias("nodes"),
        F.coalesce(F.sum("edges"), F.lit(0)).alias("edges"),
        F.coalesce(F.sum("total_weight"), F.lit(0)).alias("total_weight"),
        F.min("min_weight").alias("min_weight"),
    )
