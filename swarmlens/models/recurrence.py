"""Predict whether the peers and torrent links seen last week will recur next week.

A logistic regression is trained on labels from the week before ``cutoff`` and features from all earlier history,
then applied one week later. No data on or after the cutoff leaks into the model or its features.

Recent activity is stored as bitmasks with one bit per day: ``past`` runs back two weeks from the day before the
cutoff, and ``future`` runs forward from the cutoff. A bitwise AND gives the days on which a peer was on both of two
torrents. Full-history features are rates per crawled week, so they stay comparable as the history grows.
"""

import datetime
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swarmlens.functions.dates import date_literal
from swarmlens.operators.joins import attach
from swarmlens.operators.projection import project
from swarmlens.plans.sightings import (
    DEFAULT_CAP,
    Cap,
    memberships,
    compute_peer_activity,
)
from swarmlens.sources.crawl import Crawl
from swarmlens.sources.periods import DateLike, as_date
from swarmlens.workspace import materialize, write_scratch_table

DAYS_PER_WEEK = 7
_LAST_WEEK = f"(past & {2**DAYS_PER_WEEK - 1})"

# Frequency and recency features shared by the peer and link models.
_ACTIVITY_FEATURES = {
    "days_last_week": f"ln(bit_count({_LAST_WEEK}))",
    "days_week_before": f"ln(1 + bit_count(past >> {DAYS_PER_WEEK}))",
    "seen_week_before": f"sign(past >> {DAYS_PER_WEEK})",
    "seen_yesterday": "past & 1",
    "days_since_last_seen": "ln(length(bin(past & -past)))",
    "days_spanned": "ln(length(bin(past DIV (past & -past))))",
}
PEER_FEATURES = {
    **_ACTIVITY_FEATURES,
    "daily_torrents": "ln(daily_torrents)",
    "days_per_week": "ln(days_ever / weeks)",
}
LINK_FEATURES = {
    **_ACTIVITY_FEATURES,
    "weight": "ln(weight)",
    "shared_audience": "ln(shared_audience)",
    "overlap_per_week": "ln(overlap_ever / weeks)",
    "weaker_momentum": "weaker",
    "stronger_momentum": "stronger",
    "joint_momentum": "weaker * stronger",
}


def predict_peer_returns(crawl: Crawl, cutoff: DateLike, model_path: str) -> DataFrame:
    """Return ``peeruid, returned, probability`` for the peers seen in the week before ``cutoff``."""

    def aggregate_features(activity: DataFrame) -> DataFrame:
        daily_torrents = F.expr("avg(shared) FILTER (WHERE age > 0) AS daily_torrents")
        return activity.groupBy("peeruid").agg(
            *_build_activity_aggregates(), daily_torrents
        )

    predictions = _fit_and_predict(
        compute_peer_activity(crawl),
        ["peeruid"],
        aggregate_features,
        PEER_FEATURES,
        cutoff,
        model_path,
    )
    return predictions.withColumnRenamed("recurred", "returned")


def predict_torrent_links(
    crawl: Crawl, cutoff: DateLike, model_path: str, cap: Cap = DEFAULT_CAP
) -> DataFrame:
    """Return ``src, dst, linked_again, probability`` for the torrents linked in the week before ``cutoff``.

    Features include the link's own history, the number of peers seen on both torrents (not necessarily on the same
    day), their all-time overlap in days, and each torrent's momentum: its membership count, exponentially decayed
    with a three-day half-life.
    """

    def aggregate_features(activity: DataFrame) -> DataFrame:
        trend_exprs = (
            "ln(sum(pow(0.5, age / 3))) AS momentum",
            f"min(age) <= {DAYS_PER_WEEK} AS is_live",
        )
        torrents = (
            activity.filter("age > 0")
            .groupBy("infohash")
            .agg(*map(F.expr, trend_exprs))
        )
        peer_torrents = activity.groupBy("peeruid", "infohash").agg(
            *_build_activity_aggregates()
        )
        members = attach(peer_torrents, torrents.filter("is_live"), ["infohash"])
        return project(
            members,
            "peeruid",
            "infohash",
            carry=["past", "future", "days_ever", "momentum"],
            past=F.expr("bit_or(src_past & dst_past)"),
            future=F.expr("bit_or(src_future & dst_future)"),
            weight=F.expr("sum(bit_count(src_past & dst_past))"),
            shared_audience=F.expr("count_if(src_past > 0 AND dst_past > 0)"),
            overlap_ever=F.expr("sum(least(src_days_ever, dst_days_ever))"),
            weaker=F.expr("max(least(src_momentum, dst_momentum))"),
            stronger=F.expr("max(greatest(src_momentum, dst_momentum))"),
        )

    predictions = _fit_and_predict(
        memberships(crawl, cap),
        ["src", "dst"],
        aggregate_features,
        LINK_FEATURES,
        cutoff,
        model_path,
    )
    return predictions.withColumnRenamed("recurred", "linked_again")


def _build_activity_aggregates() -> list[Column]:
    return [
        F.expr(
            f"bit_or(if(age BETWEEN 1 AND {2 * DAYS_PER_WEEK}, 1 << (age - 1), 0)) AS past"
        ),
        F.expr("bit_or(if(age > 0, 0, 1 << -age)) AS future"),
        F.expr("count_if(age > 0) AS days_ever"),
    ]


def _fit_and_predict(
    activity: DataFrame,
    keys: Sequence[str],
    aggregate_features: Callable[[DataFrame], DataFrame],
    features: Mapping[str, str],
    cutoff: DateLike,
    model_path: str,
) -> DataFrame:
    """Fit, save, load and apply the model.

    ``aggregate_features`` reduces rows with an ``age`` column, in days, to one row per key.
    """
    activity = materialize(activity)
    feature_vector = array_to_vector(
        F.array(*(F.expr(f"double({sql})") for sql in features.values()))
    )

    def build_examples(as_of_date: datetime.date) -> DataFrame:
        activity_with_age = activity.withColumn(
            "age", F.datediff(date_literal(as_of_date), "date")
        ).filter(F.col("age") > -DAYS_PER_WEEK)
        # Measure history length relative to last week's row count, so outages and outlier dates don't inflate it.
        weeks = activity_with_age.selectExpr(
            f"try_divide(count_if(age > 0), count_if(age BETWEEN 1 AND {DAYS_PER_WEEK}))"
        ).first()[0]
        seen_last_week = (
            aggregate_features(activity_with_age)
            .filter(f"{_LAST_WEEK} > 0")
            .withColumn("weeks", F.lit(weeks or 1.0))
        )
        return seen_last_week.select(
            *keys,
            (F.col("future") > 0).alias("recurred"),
            feature_vector.alias("features"),
        )

    examples = build_examples(
        as_date(cutoff) - datetime.timedelta(DAYS_PER_WEEK)
    ).selectExpr("double(recurred) AS label", "features")
    # Laplace smoothing: one positive and one negative example keep the fit defined on short or single-class history.
    prior = activity.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double"),
        array_to_vector(F.array_repeat(F.lit(0.0), len(features))),
    )
    training = write_scratch_table(examples.union(prior))
    LogisticRegression(regParam=1e-3).fit(training.rows).save(str(model_path))
    training.discard()

    predictions = LogisticRegressionModel.load(str(model_path)).transform(
        build_examples(as_date(cutoff))
    )
    return predictions.select(
        *keys, "recurred", vector_to_array("probability")[1].alias("probability")
    )
