"""Co-occurrence networks, with edges weighted by how often two nodes occur together.

Each function builds one lazy plan for all dates of the crawl; filter the dates with ``crawl.during(period)``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swarmlens.functions.dates import collect_distinct_dates, is_in_dates
from swarmlens.operators.joins import attach
from swarmlens.operators.pairs import generate_pairs
from swarmlens.operators.projection import project
from swarmlens.plans.sightings import DEFAULT_CAP, PEER_DAY, Cap, memberships
from swarmlens.plans.swarms import count_peers_by_location
from swarmlens.sources.crawl import Crawl
from swarmlens.workspace import materialize, write_scratch_table


def torrent_network(crawl: Crawl, cap: Cap = DEFAULT_CAP) -> DataFrame:
    """Count the peers shared by each torrent pair per day, returning ``date, src, dst, weight``."""
    return project(
        memberships(crawl, cap), "peeruid", "infohash", by=["date"], weight=F.count("*")
    )


def build_overall_torrent_network(crawl: Crawl, cap: Cap = DEFAULT_CAP) -> DataFrame:
    """Sum the daily torrent networks over all dates, returning ``src, dst, weight``."""
    pairs = generate_pairs(memberships(crawl, cap), PEER_DAY, "infohash")
    return pairs.groupBy("src", "dst").agg(F.count("*").alias("weight"))


def build_torrent_star_edges(crawl: Crawl, cap: Cap = DEFAULT_CAP) -> DataFrame:
    """Build ``date, src, dst`` edges with the same connected components as the torrent network.

    Each of a peer's torrents is linked only to the peer's minimum infohash for that day, so the edge count is
    linear rather than quadratic.
    """
    members = materialize(memberships(crawl, cap))
    centres = members.groupBy(*PEER_DAY).agg(F.min("infohash").alias("src"))
    star_edges = attach(members, centres, PEER_DAY).selectExpr(
        "date", "src", "infohash AS dst"
    )
    return star_edges.filter("src <> dst").distinct()


def country_network(crawl: Crawl, cap: Cap = DEFAULT_CAP) -> DataFrame:
    """Count the torrents shared by each country pair per day, returning ``date, src, dst, weight``."""
    swarms = count_peers_by_location(crawl, cap, "country")
    return project(
        swarms, "infohash", "country", by=["date"], few_nodes=True, weight=F.count("*")
    )


def as_links(crawl: Crawl, cap: Cap = DEFAULT_CAP) -> DataFrame:
    """Count the torrents shared by each numerically ordered AS pair per day, returning ``date, src, dst, weight``."""
    swarms = count_peers_by_location(crawl, cap, "asnumber")
    return project(
        swarms, "infohash", "asnumber", by=["date"], few_nodes=True, weight=F.count("*")
    )


def as_network(crawl: Crawl, cap: Cap = DEFAULT_CAP) -> DataFrame:
    """Return :func:`as_links` in the published format, with string IDs to match the other networks."""
    return with_string_ids(as_links(crawl, cap))


def with_string_ids(edges: DataFrame) -> DataFrame:
    """Cast ``src`` and ``dst`` to strings and order them lexicographically, so AS 10 comes before AS 9."""
    endpoints = [F.col(endpoint).cast("string") for endpoint in ("src", "dst")]
    return edges.withColumns(
        {"src": F.least(*endpoints), "dst": F.greatest(*endpoints)}
    )


def build_roaming_network(crawl: Crawl, cap: Cap = DEFAULT_CAP) -> DataFrame:
    """Link ASes in which the same peer was seen on the same day, returning ``src, dst, peer_days, peers``.

    The AS networks count such a peer in both ASes, so these edges may come from a single roaming peer.
    """
    peer_locations = memberships(crawl, cap, "asnumber").drop("infohash").distinct()
    pairs = generate_pairs(peer_locations, PEER_DAY, "asnumber", few_nodes=True)
    return pairs.groupBy("src", "dst").agg(
        F.count("*").alias("peer_days"), F.count_distinct("peeruid").alias("peers")
    )


def country_overlap_histogram(crawl: Crawl, cap: Cap = DEFAULT_CAP) -> DataFrame:
    """Count torrents by day, country pair and overlap (the smaller of the two countries' peer counts).

    Returns ``date, src, dst, min_peers, weight``.
    """
    overlaps = _compute_country_overlaps(crawl, cap)
    return overlaps.groupBy("date", "src", "dst", "min_peers").agg(
        F.count("*").alias("weight")
    )


def weighted_country_network(crawl: Crawl, cap: Cap = DEFAULT_CAP) -> DataFrame:
    """Sum the smaller peer count of each country pair over all torrents, per day.

    Returns ``date, src, dst, weight``, where ``weight`` is the number of possible one-to-one cross-border matches.
    """
    overlaps = _compute_country_overlaps(crawl, cap)
    return overlaps.groupBy("date", "src", "dst").agg(
        F.sum("min_peers").alias("weight")
    )


def _compute_country_overlaps(crawl: Crawl, cap: Cap) -> DataFrame:
    swarms = count_peers_by_location(crawl, cap, "country")
    pairs = generate_pairs(
        swarms, ["infohash", "date"], "country", carry=["peers"], few_nodes=True
    )
    return pairs.withColumn("min_peers", F.least("src_peers", "dst_peers"))


def monthly_torrent_network(crawl: Crawl, cap: Cap = DEFAULT_CAP) -> DataFrame:
    """Count the peers shared by each torrent pair per month.

    The two sightings may be on different days. A peer with k torrents contributes 1/(k-1) to the fractional
    weight of each of its pairs, so its influence grows linearly rather than quadratically in k.

    Returns ``year, month, src, dst, weight, fractional_weight``.
    """
    month_cols = [F.year("date").alias("year"), F.month("date").alias("month")]
    monthly_members = (
        memberships(crawl, cap).select("peeruid", *month_cols, "infohash").distinct()
    )
    return project(
        monthly_members.withColumn(
            "torrents",
            F.count("*").over(Window.partitionBy("peeruid", "year", "month")),
        ),
        "peeruid",
        "infohash",
        by=["year", "month"],
        constants=["torrents"],
        weight=F.count("*"),
        fractional_weight=F.sum(1 / (F.col("torrents") - 1)),
    )


def build_rolling_country_network(
    crawl: Crawl, cap: Cap = DEFAULT_CAP, window_days: int = 7
) -> DataFrame:
    """Build the country network over a rolling window of ``window_days`` ending on each observed date.

    Returns ``date, src, dst, torrents, overlap``. ``torrents`` counts the torrents with peers in both countries
    during the window, and ``overlap`` sums the smaller of the two distinct peer counts.
    """
    members = write_scratch_table(
        memberships(crawl, cap, "country"), dates=collect_distinct_dates()
    )
    # End each membership's validity interval before the peer's next one, so each window counts a peer once
    # without having to deduplicate the exploded rows.
    next_date = F.lead("date").over(
        Window.partitionBy("peeruid", "infohash", "country").orderBy("date")
    )
    swarms = (
        members.rows.withColumn(
            "until",
            F.least(F.date_add("date", window_days - 1), F.date_sub(next_date, 1)),
        )
        .select(
            F.explode(F.sequence(F.unix_date("date"), F.unix_date("until"))).alias(
                "end"
            ),
            "infohash",
            "country",
        )
        .groupBy(F.date_from_unix_date("end").alias("date"), "infohash", "country")
        .agg(F.count("*").alias("peers"))
    )
    return project(
        swarms.filter(is_in_dates(members.metrics["dates"])),
        "infohash",
        "country",
        by=["date"],
        carry=["peers"],
        few_nodes=True,
        torrents=F.count("*"),
        overlap=F.sum(F.least("src_peers", "dst_peers")),
    )
