"""Item-based collaborative filtering that predicts which swarms a peer will join next.

The model consists of a top-N list of related torrents for each torrent and a global ranking by recent popularity.
A candidate's score for a peer is its maximum score across the popularity ranking and the lists of the torrents in
that peer's history.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swarmlens.functions.dates import date_literal
from swarmlens.operators.joins import attach
from swarmlens.operators.projection import project
from swarmlens.operators.ranking import with_row_number, top_k
from swarmlens.plans.sightings import DEFAULT_CAP, Cap, memberships
from swarmlens.sources.crawl import Crawl
from swarmlens.sources.files import Location
from swarmlens.sources.periods import DateLike, as_date
from swarmlens.workspace import (
    repartition_by_keys,
    materialize,
    write_scratch_table,
    default_partition_count,
)

# Pseudo-count that smooths related-torrent scores toward global popularity.
_PRIOR_WEIGHT = 20
# Popularity alone is a weak signal, so it mainly serves as a fallback when there are too few related torrents.
_POPULARITY_DISCOUNT = 0.05
# Over-fetch on the first pass, since one or two candidates per list are usually already in the peer's history.
_EXTRA_CANDIDATES = 2
_DEPTH_GROWTH_FACTOR = 8


def get_history_before(
    crawl: Crawl, cutoff: DateLike, cap: Cap = DEFAULT_CAP, half_life_days: float = 7
) -> DataFrame:
    """Return ``peeruid, infohash, recency`` before ``cutoff``. Recency decays exponentially after the peer joins."""
    cutoff_date = date_literal(as_date(cutoff))
    recency = F.pow(0.5, F.datediff(cutoff_date, F.min("date")) / half_life_days).alias(
        "recency"
    )
    return materialize(
        memberships(crawl, cap)
        .filter(F.col("date") < cutoff_date)
        .groupBy("peeruid", "infohash")
        .agg(recency)
    )


def fit(history: DataFrame, model_path: str, depth: int = 100) -> None:
    """Fit and save the recommender.

    Writes the popularity ranking to ``<model_path>/popular`` and each torrent's top ``depth`` related torrents
    to ``<model_path>/companions``.
    """
    weighted_counts = write_scratch_table(
        history.groupBy("infohash").agg(F.sum("recency").alias("joins")),
        total=F.sum("joins"),
    )
    share = F.coalesce(
        F.try_divide("joins", F.lit(weighted_counts.metrics["total"])), F.lit(0.0)
    )
    popularity = weighted_counts.rows.select(
        "infohash",
        share.alias("popularity"),
        (_POPULARITY_DISCOUNT * share).alias("score"),
    )
    with_row_number(popularity, [], [F.desc("score"), "infohash"]).drop(
        "group_size"
    ).write.parquet(f"{model_path}/popular")
    _rank_related_torrents(history, popularity, depth).write.parquet(
        f"{model_path}/companions"
    )
    (Location(history.sparkSession, model_path) / "depth").publish_text(str(depth))


def recommend(history: DataFrame, model_path: str, count: int = 10) -> DataFrame:
    """Recommend the top ``count`` unseen torrents for each peer in the ``history`` used to fit the model.

    The first pass reads only the top of each candidate list. A peer is resolved once no unread candidate could
    enter its top ``count``; the few remaining peers are retried at increasing depth. Beyond the saved depth, lists
    are recomputed for those peers' torrents only. The result is exact.

    Returns ``peeruid, rank, infohash, score``.
    """
    spark = history.sparkSession
    saved_related, popularity = (
        spark.read.parquet(f"{model_path}/{name}") for name in ("companions", "popular")
    )
    saved_depth = int((Location(spark, model_path) / "depth").read_text())
    results = []
    pending_history = history
    depth = count + _EXTRA_CANDIDATES
    while True:
        related = (
            saved_related
            if depth < saved_depth
            else _expand_candidate_lists(
                pending_history, history, popularity, depth + 1
            )
        )
        ranked = write_scratch_table(
            _rank_candidates(pending_history, related, popularity, count, depth),
            open=F.count_if("is_unread"),
        )
        unresolved_peers = materialize(
            ranked.rows.filter("is_unread").select("peeruid")
        )
        results.append(
            ranked.rows.join(unresolved_peers, "peeruid", "left_anti")
            if ranked.metrics["open"]
            else ranked.rows
        )
        if not ranked.metrics["open"]:
            return reduce(DataFrame.unionByName, results).select(
                "peeruid", "rank", "infohash", "score"
            )
        pending_history = materialize(
            attach(pending_history, unresolved_peers, ["peeruid"], "left_semi")
        )
        depth = depth * _DEPTH_GROWTH_FACTOR


def _rank_related_torrents(
    history: DataFrame, popularity: DataFrame, depth: int
) -> DataFrame:
    """Return ``taken, infohash, score, position`` for each torrent's top ``depth`` related torrents.

    All score inputs except the per-pair sum are joined before pairing, so the pairs are never materialised.
    """
    peer_totals = history.groupBy("peeruid").agg(F.sum("recency").alias("of_peer"))
    cooccurrence_weight = F.sum(F.col("of_peer") - F.col("recency")).alias("all_joins")
    torrent_totals = (
        attach(history, peer_totals, ["peeruid"])
        .groupBy("infohash")
        .agg(cooccurrence_weight)
    )
    members = attach(
        history,
        torrent_totals.join(popularity.select("infohash", "popularity"), "infohash"),
        ["infohash"],
    )

    def score(source: str, candidate: str) -> Column:
        smoothed_count = F.sum(f"{candidate}_recency") + _PRIOR_WEIGHT * F.max(
            f"{candidate}_popularity"
        )
        return smoothed_count / (F.max(f"{source}_all_joins") + _PRIOR_WEIGHT)

    carry_cols = ["recency", "popularity", "all_joins"]
    pairs = project(
        members,
        "peeruid",
        "infohash",
        carry=carry_cols,
        to_src=score("dst", "src"),
        to_dst=score("src", "dst"),
    )
    candidates = pairs.selectExpr(
        "stack(2, src, dst, to_dst, dst, src, to_src) AS (taken, infohash, score)"
    )
    return top_k(
        candidates, ["taken"], [F.desc("score"), "infohash"], depth
    ).withColumnRenamed("rank", "position")


def _expand_candidate_lists(
    pending_history: DataFrame, history: DataFrame, popularity: DataFrame, depth: int
) -> DataFrame:
    """Recompute candidate lists for the torrents in ``pending_history``. Only their peers' history is needed."""
    torrents = pending_history.select("infohash").distinct()
    peers = (
        attach(history, torrents, ["infohash"], "left_semi")
        .select("peeruid")
        .distinct()
    )
    related = _rank_related_torrents(
        materialize(attach(history, peers, ["peeruid"], "left_semi")), popularity, depth
    )
    return attach(related, torrents.toDF("taken"), ["taken"], "left_semi")


def _rank_candidates(
    history: DataFrame,
    related: DataFrame,
    popularity: DataFrame,
    count: int,
    depth: int,
) -> DataFrame:
    """Return each peer's top ``count`` unseen torrents from the first ``depth`` entries of its candidate lists.

    The next entry of each list is also ranked, flagged ``is_unread``, as an upper bound on the remaining scores.
    """
    related, popularity = (
        df.filter(F.col("position") <= depth + 1) for df in (related, popularity)
    )
    sorted_entries = F.expr(
        "sort_array(collect_list(struct(position, infohash, score))) AS head"
    )
    related_lists = (
        related.groupBy("taken")
        .agg(sorted_entries)
        .selectExpr("taken", "head.infohash AS others", "head.score AS scores")
    )
    peer_torrents = history.selectExpr("peeruid", "infohash AS taken")
    if depth <= count + _EXTRA_CANDIDATES:
        # Repartition short lists by peer while they are still arrays, to avoid shuffling the exploded rows.
        candidate_lists = repartition_by_keys(
            attach(peer_torrents, related_lists, ["taken"], "left"), "peeruid", growth=4
        )
    else:
        # Repartition before exploding to avoid skew: no task should get all the long lists of a very active peer.
        peer_torrents = peer_torrents.repartition(
            default_partition_count(history.sparkSession), "peeruid", "taken"
        )
        candidate_lists = attach(peer_torrents, related_lists, ["taken"], "left")
    popularity_list = materialize(
        popularity.agg(sorted_entries).selectExpr(
            "struct(head.infohash AS others, head.score AS scores) AS list"
        )
    )
    candidate_sources_sql = """array(
        struct(array(taken) AS others, array(0D) AS scores, true AS owned),
        struct(others, scores, false AS owned),
        struct(charts.others AS others, charts.scores AS scores, false AS owned)
    )"""
    candidates = (
        candidate_lists.withColumn("charts", popularity_list.scalar())
        .selectExpr("peeruid", f"inline({candidate_sources_sql})")
        .selectExpr("*", "posexplode(others) AS (above, infohash)")
        .selectExpr(
            "peeruid",
            "infohash",
            f"above >= {depth} AS is_unread",
            "scores[above] AS score",
            "owned",
        )
        .groupBy("peeruid", "infohash", "is_unread")
        .agg(F.max("score").alias("score"), F.bool_or("owned").alias("owned"))
        .filter("NOT owned")
    )
    return top_k(
        candidates, ["peeruid"], [F.desc("score"), "infohash", "is_unread"], count
    )
