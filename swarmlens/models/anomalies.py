"""Peer anomaly detection. A monitoring peer can stay under the cap, but is unlikely to behave like a downloader."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.functions.dates import with_date_column
from swarmlens.functions.known import known_or_null
from swarmlens.models.linear import (
    build_linear_map_exprs,
    compute_second_moments,
    whitening,
)
from swarmlens.operators.joins import attach
from swarmlens.plans.sightings import (
    DEFAULT_CAP,
    PEER_DAY,
    filter_valid_sightings,
    within_cap,
)
from swarmlens.sources.crawl import Crawl
from swarmlens.workspace import materialize

# Counts are log-transformed to make their long-tailed distributions approximately normal.
FEATURES = {
    "active_days": "ln(days)",
    "distinct_torrents": "ln(torrents)",
    "busiest_day": "ln(most_torrents)",
    "hours_online": "ln(1 + daily_hours)",
    "torrent_turnover": "ln(torrents / memberships)",
    "networks_used": "ln(greatest(ases, 1))",
    "obscure_torrents": "obscurity",
    "underreporting": "ln(1 + unreported / days)",
}

# Ridge term added to each variance so that a near-constant feature can't dominate the score.
_RIDGE = 0.05


def compute_peer_features(crawl: Crawl, cap: int = DEFAULT_CAP) -> DataFrame:
    """Return one row per peer with the aggregates used by ``FEATURES``, plus ``admitted_days`` (days within the cap)."""
    sightings = filter_valid_sightings(crawl.sightings).select(
        *PEER_DAY, "infohash", known_or_null("asnumber"), known_or_null("hour")
    )
    daily_sightings = materialize(
        sightings.groupBy(*PEER_DAY, "infohash", "asnumber").agg(
            F.expr("bit_or(shiftleft(1, hour)) AS hour_bits")
        )
    )
    reported_counts = (
        with_date_column(crawl.activity.filter("shared >= 1"))
        .groupBy(*PEER_DAY)
        .agg(F.min("shared").alias("shared"))
    )
    daily_stats = daily_sightings.groupBy(*PEER_DAY).agg(
        F.count_distinct("infohash").alias("seen"),
        F.expr("coalesce(bit_count(bit_or(hour_bits)), 0) AS hours"),
    )
    activity_stats = (
        daily_stats.join(reported_counts, PEER_DAY, "left")
        .groupBy("peeruid")
        .agg(
            F.count("*").alias("days"),
            F.sum("seen").alias("memberships"),
            F.max("seen").alias("most_torrents"),
            F.avg("hours").alias("daily_hours"),
            F.expr("sum(greatest(seen - shared, 0)) AS unreported"),
            F.count_if(within_cap(cap)).alias("admitted_days"),
        )
    )
    peer_torrents = daily_sightings.select("peeruid", "infohash").distinct()
    torrent_stats = (
        attach(peer_torrents, peer_torrents.groupBy("infohash").count(), ["infohash"])
        .groupBy("peeruid")
        .agg(F.count("*").alias("torrents"), F.avg(-F.ln("count")).alias("obscurity"))
    )
    asn_counts = daily_sightings.groupBy("peeruid").agg(
        F.count_distinct("asnumber").alias("ases")
    )
    return activity_stats.join(torrent_stats, "peeruid").join(asn_counts, "peeruid")


def compute_anomaly_scores(crawl: Crawl, cap: int = DEFAULT_CAP) -> DataFrame:
    """Return ``peeruid, score, main_feature, under_cap, admitted_days, days, torrents`` for each peer.

    A peer is ``under_cap`` if it is within the cap on at least one active day, and is therefore included in the
    networks. The baseline is the mean and covariance of ``FEATURES`` over those peers. ``score`` is a peer's
    Mahalanobis distance from the baseline, so it also detects unusual combinations of typical values. ``main_feature``
    is the feature with the largest standardized deviation.
    """
    feature_exprs = (f"double({sql}) AS {name}" for name, sql in FEATURES.items())
    summary_exprs = (
        "admitted_days > 0 AS under_cap",
        "admitted_days",
        "days",
        "torrents",
    )
    peers = materialize(
        compute_peer_features(crawl, cap).selectExpr(
            "peeruid", *summary_exprs, *feature_exprs
        )
    )
    moments = compute_second_moments(peers.filter("under_cap"), ["1D", *FEATURES])
    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)

    deviations = [f"{name} - {mean:.17e}D" for name, mean in zip(FEATURES, means)]
    squared_distance = " + ".join(
        f"pow({sql}, 2)"
        for sql in build_linear_map_exprs(whitening(covariance, _RIDGE), deviations)
    )
    z_score_structs = [
        f"struct(abs({deviation}) / {stddev:.17e}D AS size, '{name}' AS name)"
        for name, deviation, stddev in zip(
            FEATURES, deviations, np.sqrt(covariance.diagonal() + _RIDGE)
        )
    ]
    return peers.selectExpr(
        "peeruid",
        f"sqrt({squared_distance}) AS score",
        f"greatest({', '.join(z_score_structs)}).name AS main_feature",
        *summary_exprs,
    )
