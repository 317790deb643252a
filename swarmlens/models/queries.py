"""Model queries with default settings, run on a table directory or a crawl. Fitted models are saved to scratch space.

Predictive models are trained on data before ``cutoff``; predictions are returned alongside the observed outcomes.
"""

from pyspark.sql import DataFrame, SparkSession

from swarmlens.functions.dates import split_date
from swarmlens.models import demand, recommendations, recurrence
from swarmlens.models.anomalies import compute_anomaly_scores
from swarmlens.models.embeddings import compute_spectral_embedding
from swarmlens.networks.cooccurrence import build_overall_torrent_network
from swarmlens.plans.sightings import DEFAULT_CAP
from swarmlens.plans.torrent_numbers import TorrentIndexer
from swarmlens.sources.crawl import Crawl, Source
from swarmlens.workspace import new_scratch_path

DEFAULT_CUTOFF = "2016-03-07"


def torrent_recommendations(
    spark: SparkSession,
    source: Source,
    cutoff: str = DEFAULT_CUTOFF,
    cap: int = DEFAULT_CAP,
) -> DataFrame:
    """Recommend the ten swarms that each peer is most likely to join next."""
    indexer = TorrentIndexer(Crawl.of(spark, source))
    history = recommendations.get_history_before(indexer.crawl, cutoff, cap)
    model_path = new_scratch_path(spark, "recommender")
    recommendations.fit(history, model_path)
    indexer.names.write.parquet(f"{model_path}/torrents")
    return indexer.decode(recommendations.recommend(history, model_path), "infohash")


def torrent_link_prediction(
    spark: SparkSession,
    source: Source,
    cutoff: str = DEFAULT_CUTOFF,
    cap: int = DEFAULT_CAP,
) -> DataFrame:
    """Predict the probability that each of last week's torrent links recurs next week."""
    model_path = new_scratch_path(spark, "link_model")
    return recurrence.predict_torrent_links(
        Crawl.of(spark, source), cutoff, model_path, cap
    )


def peer_return_prediction(
    spark: SparkSession, source: Source, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability that each of last week's peers returns next week."""
    model_path = new_scratch_path(spark, "return_model")
    return recurrence.predict_peer_returns(Crawl.of(spark, source), cutoff, model_path)


def as_demand_forecast(
    spark: SparkSession,
    source: Source,
    cutoff: str = DEFAULT_CUTOFF,
    cap: int = DEFAULT_CAP,
) -> DataFrame:
    """Forecast each AS's daily peer count for the week starting at ``cutoff``."""
    return split_date(demand.forecast_peers(Crawl.of(spark, source), cutoff, cap))


def as_usage_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Group ASes into four clusters by hourly usage profile."""
    return demand.cluster_usage_profiles(Crawl.of(spark, source))


def traffic_gravity_model(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Fit a daily model of how traffic between two ASes scales with the product of their peer counts."""
    return split_date(demand.fit_gravity_models(Crawl.of(spark, source), cap))


def torrent_embeddings(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Compute 16-dimensional embeddings that place linked torrents close together, and write them to Parquet."""
    output_path = new_scratch_path(spark, "embeddings")
    indexer = TorrentIndexer(Crawl.of(spark, source))
    network = build_overall_torrent_network(indexer.crawl, cap)
    embeddings = compute_spectral_embedding(
        network, named=lambda nodes: indexer.decode(nodes, "node")
    )
    embeddings.withColumnRenamed("node", "infohash").write.parquet(output_path)
    return spark.read.parquet(output_path)


def peer_anomaly_scores(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Score how far each peer deviates from typical peer behaviour."""
    return compute_anomaly_scores(Crawl.of(spark, source), cap)
