"""Torrent reports: similarity, frequent itemsets, transitions, lifecycles and popularity by country."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swarmlens.functions.dates import hour_index
from swarmlens.operators.joins import attach
from swarmlens.operators.pairs import symmetrize_edges, generate_pairs
from swarmlens.operators.ranking import top_k
from swarmlens.plans.sightings import DEFAULT_CAP, Cap, get_audiences, memberships
from swarmlens.plans.torrent_numbers import TorrentIndexer
from swarmlens.sources.crawl import Crawl
from swarmlens.workspace import materialize, write_scratch_table


def find_similar_torrents(
    crawl: Crawl, cap: Cap = DEFAULT_CAP, count: int = 10
) -> DataFrame:
    """Find each torrent's nearest neighbors by Jaccard similarity of audiences, which normalizes for popularity."""
    members = materialize(get_audiences(crawl, cap))
    audience_sizes = members.groupBy("infohash").agg(F.count("*").alias("audience"))
    overlaps = (
        generate_pairs(
            attach(members, audience_sizes, ["infohash"]),
            ["peeruid"],
            "infohash",
            carry=["audience"],
        )
        .groupBy("src", "dst")
        .agg(
            F.count("*").alias("common_peers"),
            F.expr("max(src_audience + dst_audience)").alias("both"),
        )
        .selectExpr(
            "src",
            "dst",
            "common_peers",
            "common_peers / (`both` - common_peers) AS jaccard",
        )
    )
    order = [F.desc("jaccard"), F.desc("common_peers"), "other"]
    ranked = top_k(
        symmetrize_edges(overlaps, "infohash", "other"), ["infohash"], order, count
    )
    return ranked.select("infohash", "rank", "other", "common_peers", "jaccard")


def find_frequent_triples(
    crawl: Crawl, cap: Cap = DEFAULT_CAP, min_peers: int = 5
) -> DataFrame:
    """Find sets of three torrents with at least ``min_peers`` common peers, such as episodes of a series.

    ``lift`` is the ratio of observed support to that expected under independence, and ``confidence`` is the maximum
    over the rules that predict one torrent from the other two. As in Apriori, pairs are generated only from frequent
    torrents and triples only from frequent pairs, which avoids enumerating all triples of a peer with many torrents.
    """
    indexer = TorrentIndexer(crawl)
    baskets = materialize(get_audiences(indexer.crawl, cap))
    support = F.count("*").alias("support")
    is_frequent = F.col("support") >= min_peers
    freq_items = materialize(
        baskets.groupBy("infohash").agg(support).filter(is_frequent)
    )
    pairs = generate_pairs(
        attach(baskets, freq_items, ["infohash"], "left_semi"), ["peeruid"], "infohash"
    )
    freq_pairs = materialize(
        pairs.groupBy("src", "dst").agg(support).filter(is_frequent)
    )

    # Generate candidate triples by combining a peer's frequent pairs that share the same first torrent.
    pruned = attach(pairs, freq_pairs, ["src", "dst"], "left_semi").selectExpr(
        "peeruid", "src AS a", "dst AS next"
    )
    triples = (
        generate_pairs(pruned, ["peeruid", "a"], "next")
        .groupBy("a", F.col("src").alias("b"), F.col("dst").alias("c"))
        .agg(F.count("*").alias("peers"))
        .filter(F.col("peers") >= min_peers)
    )
    for item_col in ("a", "b", "c"):
        triples = attach(
            triples, freq_items.toDF(item_col, f"with_{item_col}"), [item_col], "left"
        )
    for first, second in (("a", "b"), ("a", "c"), ("b", "c")):
        triples = attach(
            triples,
            freq_pairs.toDF(first, second, f"with_{first}{second}"),
            [first, second],
            "left",
        )
    basket_count = baskets.select(F.count_distinct("peeruid").cast("double")).scalar()
    return (
        indexer.decode(triples, "a", "b", "c")
        .withColumn("baskets", basket_count)
        .selectExpr(
            "a AS torrent_a",
            "b AS torrent_b",
            "c AS torrent_c",
            "peers",
            "peers * baskets * baskets / with_a / with_b / with_c AS lift",
            "peers / least(with_ab, with_ac, with_bc) AS confidence",
        )
    )


def build_transition_network(
    crawl: Crawl, cap: Cap = DEFAULT_CAP, max_gap_hours: int = 48
) -> DataFrame:
    """Build a directed network counting the ``peers`` that started ``dst`` 1 to ``max_gap_hours`` hours after ``src``.

    Start times are grouped into buckets of ``max_gap_hours`` and replicated into the preceding bucket. Pairs are
    generated within each bucket, so the cost per peer is linear rather than quadratic in the length of its history.
    """
    indexer = TorrentIndexer(crawl)
    members = memberships(indexer.crawl, cap, "hour")
    starts = members.groupBy("peeruid", "infohash").agg(F.min(hour_index()).alias("at"))
    bucket = F.floor(F.col("at") / max_gap_hours)
    bucketed = starts.withColumn("slot", F.explode(F.array(bucket, bucket - 1)))
    edges = (
        generate_pairs(bucketed, ["peeruid", "slot"], "infohash", carry=["at"])
        .filter(F.floor(F.least("src_at", "dst_at") / max_gap_hours) == F.col("slot"))
        .selectExpr(
            "if(src_at < dst_at, src, dst) AS src",
            "if(src_at < dst_at, dst, src) AS dst",
            "abs(dst_at - src_at) AS gap",
        )
        .filter(F.col("gap").between(1, max_gap_hours))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("peers"), F.avg("gap").alias("mean_gap_hours"))
    )
    return indexer.decode(edges, "src", "dst")


def compute_swarm_lifecycles(crawl: Crawl, cap: Cap = DEFAULT_CAP) -> DataFrame:
    """Compute each swarm's first, peak and last dates, and the days it took to fall to half its peak size.

    ``half_life_days`` is null if the swarm had not halved by the end of the crawl.
    """
    members = write_scratch_table(
        memberships(crawl, cap), crawl_end=F.max(F.unix_date("date"))
    )
    first_seen = F.min("date").over(Window.partitionBy("peeruid", "infohash"))
    daily_counts = (
        members.rows.withColumn("is_new", F.col("date") == first_seen)
        .groupBy("infohash", "date")
        .agg(F.count("*").alias("size"), F.count_if("is_new").alias("newcomers"))
    )
    torrent_window = Window.partitionBy("infohash")
    next_day_window = torrent_window.orderBy(F.unix_date("date")).rangeBetween(1, 1)
    daily_stats = daily_counts.withColumns(
        {
            "peak_peers": F.max("size").over(torrent_window),
            "peak_date": F.min_by("date", F.struct(-F.col("size"), "date")).over(
                torrent_window
            ),
            "next_size": F.coalesce(F.max("size").over(next_day_window), F.lit(0)),
        }
    )
    halves_next_day = F.expr("date >= peak_date AND 2 * next_size <= peak_peers")
    has_next_day = F.unix_date("date") < F.lit(members.metrics["crawl_end"])
    return daily_stats.groupBy("infohash").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("active_days"),
        F.sum("newcomers").alias("peers"),
        F.max("peak_peers").alias("peak_peers"),
        F.max("peak_date").alias("peak_date"),
        F.min(
            F.when(halves_next_day & has_next_day, F.datediff("date", "peak_date") + 1)
        ).alias("half_life_days"),
    )


def rank_torrents_by_country(
    crawl: Crawl, cap: Cap = DEFAULT_CAP, count: int = 10
) -> DataFrame:
    """Return each country's top torrents by peer count. ``lift`` above 1 means more popular there than globally."""
    counts = write_scratch_table(
        get_audiences(crawl, cap, "country")
        .groupBy("country", "infohash")
        .agg(F.count("*").alias("peers")),
        total=F.sum("peers"),
    )
    ranked = top_k(
        counts.rows,
        ["country"],
        [F.desc("peers"), "infohash"],
        count,
        country_total=F.sum("peers"),
    )
    world_share = F.sum("peers") / F.lit(counts.metrics["total"])
    return ranked.join(
        counts.rows.groupBy("infohash").agg(world_share.alias("world_share")),
        "infohash",
    ).selectExpr(
        "country",
        "rank",
        "infohash",
        "peers",
        "peers / country_total AS country_share",
        "peers / country_total / world_share AS lift",
    )
