"""Per-AS demand models: weekly peer forecasts, hourly usage clusters and traffic gravity models."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.functions.dates import (
    HOURS_PER_DAY,
    date_literal,
    collect_distinct_dates,
)
from swarmlens.networks.traffic import traffic_edges
from swarmlens.operators.joins import join_vertex_attributes
from swarmlens.plans.sightings import (
    DEFAULT_CAP,
    PEER_DAY,
    Cap,
    memberships,
    filter_valid_sightings,
)
from swarmlens.plans.swarms import join_torrent_sizes
from swarmlens.sources.crawl import Crawl
from swarmlens.sources.periods import DateLike, as_date
from swarmlens.workspace import materialize, write_scratch_table

# Pseudo-count, in peers, that shrinks an AS's weekday factor toward 1 when there are few observations.
_WEEKDAY_PRIOR = 20


def forecast_peers(
    crawl: Crawl,
    start: DateLike,
    cap: Cap = DEFAULT_CAP,
    days: int = 7,
    half_life_days: float = 7,
) -> DataFrame:
    """Forecast daily peer counts per AS for ``days`` days from ``start``, using only earlier data.

    Each AS's level is its exponentially weighted mean over the crawled days. A weekday factor captures weekly
    seasonality, such as office versus residential usage. The forecast is the median of a Poisson distribution
    with the resulting mean, which minimises absolute error.

    Returns ``asnumber, date, peers, forecast``, where ``peers`` is the observed count.
    """
    start = as_date(start)
    counts = write_scratch_table(
        _count_daily_peers(memberships(crawl, cap, "asnumber")),
        dates=collect_distinct_dates(),
    )
    training_dates = [
        date for date in map(as_date, counts.metrics["dates"]) if date < start
    ]
    latest_date = max(training_dates, default=start)
    exposure = [0.0] * 7
    for date in training_dates:
        exposure[date.weekday()] += 0.5 ** ((latest_date - date).days / half_life_days)

    decayed_peers = F.col("peers") * F.pow(
        0.5, F.datediff(date_literal(latest_date), "date") / half_life_days
    )
    weekday_sums = [
        F.sum(F.when(F.weekday("date") == weekday, decayed_peers).otherwise(0))
        for weekday in range(7)
    ]
    as_stats = (
        counts.rows.filter(F.col("date") < date_literal(start))
        .groupBy("asnumber")
        .agg(
            (F.sum(decayed_peers) / sum(exposure)).alias("level"),
            F.array(*weekday_sums).alias("by_weekday"),
        )
    )
    forecast_dates = F.array(
        *(F.date_add(date_literal(start), offset) for offset in range(days))
    )
    level, weekday = F.col("level"), F.weekday("date")
    observed = F.get("by_weekday", weekday)
    expected = level * F.get(F.lit(exposure), weekday)
    mean = level * (observed + _WEEKDAY_PRIOR) / (expected + _WEEKDAY_PRIOR)
    return (
        as_stats.withColumn("date", F.explode(forecast_dates))
        .join(counts.rows, ["asnumber", "date"], "left")
        .fillna(0, ["peers"])
        .select(
            "asnumber",
            "date",
            "peers",
            F.floor(mean + 1 / 3).cast("double").alias("forecast"),
        )
    )


def cluster_usage_profiles(
    crawl: Crawl, num_clusters: int = 4, min_peer_hours: int = 50, num_runs: int = 3
) -> DataFrame:
    """Cluster ASes by their hourly usage profile with k-means.

    An AS's profile is the share of its peer-hours in each hour of the day. Since k-means can reach a local
    optimum, it runs to convergence with ``num_runs`` different seeds and the lowest-cost model is used.

    Returns ``asnumber, peer_hours, cluster, distance``, where ``distance`` is the Euclidean distance from the
    profile to its cluster centroid.
    """
    hours = range(HOURS_PER_DAY)
    peer_hours = (
        filter_valid_sightings(crawl.sightings, "asnumber", "hour")
        .select("asnumber", *PEER_DAY, "hour")
        .distinct()
    )
    profile = F.expr(
        f"array({', '.join(f'count_if(hour = {hour}) / count(*)' for hour in hours)})"
    )
    profiles = write_scratch_table(
        peer_hours.groupBy("asnumber")
        .agg(F.count("*").alias("peer_hours"), profile.alias("profile"))
        .filter(F.col("peer_hours") >= min_peer_hours)
        .orderBy("asnumber"),
        count=F.count("*"),
    )
    features_df = profiles.rows.withColumn("features", array_to_vector("profile"))
    if profiles.metrics["count"]:
        kmeans = KMeans(
            k=num_clusters, maxIter=2**31 - 1, tol=1e-9, predictionCol="cluster"
        )
        models = [kmeans.setSeed(seed).fit(features_df) for seed in range(num_runs)]
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(features_df)
    else:
        assignments = features_df.withColumn("cluster", F.lit(0))

    centroid = F.expr(f"array({', '.join(f'avg(profile[{hour}])' for hour in hours)})")
    distance = F.expr(
        "sqrt(aggregate(zip_with(profile, centre, (x, y) -> x - y), 0D, (sum, d) -> sum + d * d))"
    )
    centroids = F.broadcast(
        assignments.groupBy("cluster").agg(centroid.alias("centre"))
    )
    return assignments.join(centroids, "cluster").select(
        "asnumber", "peer_hours", "cluster", distance.alias("distance")
    )


def fit_gravity_models(
    crawl: Crawl, cap: Cap = DEFAULT_CAP, min_edges: int = 10
) -> DataFrame:
    """Fit ``ln(traffic) = intercept + slope * ln(peers_src * peers_dst)`` by least squares for each date.

    A slope near 1 means that traffic between two ASes is proportional to the product of their peer counts.
    """
    members = materialize(memberships(crawl, cap, "asnumber"))
    swarms = members.groupBy("date", "infohash", "asnumber").agg(
        F.count("*").alias("peers")
    )
    edges = materialize(
        traffic_edges(join_torrent_sizes(swarms, crawl)).filter("weight > 0")
    )
    observations = join_vertex_attributes(
        edges, _count_daily_peers(members), "asnumber", ["date"]
    ).selectExpr("date", "ln(weight) AS y", "ln(double(src_peers) * dst_peers) AS x")
    fits = observations.groupBy("date").agg(
        F.count("*").alias("edges"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_slope("y", "x").alias("slope"),
        (F.min("x") < F.max("x")).alias("varies"),
    )
    return fits.filter((F.col("edges") >= min_edges) & F.col("varies")).drop("varies")


def _count_daily_peers(members: DataFrame) -> DataFrame:
    return members.groupBy("date", "asnumber").agg(
        F.count_distinct("peeruid").alias("peers")
    )
