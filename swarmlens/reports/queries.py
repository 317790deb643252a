"""Report entry points with default settings. Each accepts a directory of tables or a ``Crawl``."""

from pyspark.sql import DataFrame, SparkSession

from swarmlens.functions.dates import split_date
from swarmlens.networks.cooccurrence import as_links
from swarmlens.plans.sightings import DEFAULT_CAP
from swarmlens.reports import networks, peers, quality, torrents, traffic
from swarmlens.sources.crawl import Crawl, Source


def as_traffic_locality(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Compute the share of each AS's daily download volume that is served within the AS."""
    return split_date(traffic.compute_traffic_locality(Crawl.of(spark, source), cap))


def as_top_partners(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Return each AS's top five partners by traffic volume."""
    return traffic.top_partners(Crawl.of(spark, source), cap)


def as_link_top_torrents(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Return the top three torrents by traffic volume for each AS link."""
    return traffic.rank_torrents_by_link(Crawl.of(spark, source), cap)


def torrent_traffic_ranking(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Return the top 20 torrents by inter-AS traffic for each day."""
    return split_date(traffic.rank_torrents_by_traffic(Crawl.of(spark, source), cap))


def as_peak_hour_traffic(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Compute peak and 95th-percentile hourly traffic per AS and month."""
    return traffic.compute_peak_hours(Crawl.of(spark, source), cap)


def as_cache_savings(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Estimate the cache size and traffic savings if each AS cached its top ten torrents."""
    return traffic.cache_savings(Crawl.of(spark, source), cap)


def as_demand_spikes(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Find days on which an AS's demand exceeds three times its median over the previous week."""
    return split_date(traffic.detect_demand_spikes(Crawl.of(spark, source), cap))


def cap_sensitivity_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the size of the daily country network for six different caps."""
    return split_date(networks.sweep_caps(Crawl.of(spark, source)))


def as_network_churn(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Report the AS links retained, added and removed from day to day."""
    return split_date(networks.compute_link_churn(Crawl.of(spark, source), cap))


def as_network_summary(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Compute the size, density and degree assortativity of each daily AS network."""
    return split_date(
        networks.summarize_networks(as_links(Crawl.of(spark, source), cap))
    )


def country_affinity(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Measure how often countries co-occur in swarms relative to what their sizes predict."""
    return networks.compute_country_affinity(Crawl.of(spark, source), cap)


def torrent_similarity(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Return each torrent's ten most similar torrents by audience overlap."""
    return torrents.find_similar_torrents(Crawl.of(spark, source), cap)


def torrent_bundles(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Find torrent triples with at least five peers in common."""
    return torrents.find_frequent_triples(Crawl.of(spark, source), cap)


def torrent_succession(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Build the directed network of torrents that peers start within two days of each other."""
    return torrents.build_transition_network(Crawl.of(spark, source), cap)


def swarm_lifecycle(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Summarize the growth, peak and decline of each torrent's swarm."""
    return torrents.compute_swarm_lifecycles(Crawl.of(spark, source), cap)


def country_top_torrents(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Return each country's top ten torrents by peer count, with their lift over global popularity."""
    return torrents.rank_torrents_by_country(Crawl.of(spark, source), cap)


def swarm_sessions(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Sessionize each peer's activity in each swarm."""
    return peers.swarm_sessions(Crawl.of(spark, source), cap)


def peer_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute retention for each daily cohort of new peers."""
    return peers.retention(Crawl.of(spark, source))


def heavy_sharer_profile(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Profile the ASes that host peers exceeding the cap."""
    return peers.profile_heavy_sharers(Crawl.of(spark, source), cap)


def peer_similarity_network(spark: SparkSession, source: Source) -> DataFrame:
    """Find peer pairs with at least five common torrents and a Jaccard similarity of at least 0.5."""
    return peers.find_similar_peers(Crawl.of(spark, source))


def daily_activity_reconcile(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Reconcile the activity feed against the sightings for each day."""
    return split_date(quality.reconcile_activity(Crawl.of(spark, source), cap))


def traffic_input_funnel(
    spark: SparkSession, source: Source, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Count the sightings dropped per day by each input filter of the traffic estimate."""
    return split_date(quality.compute_input_funnel(Crawl.of(spark, source), cap))


def tracker_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each daily swarm observed by the crawl."""
    return split_date(quality.tracker_coverage(Crawl.of(spark, source)))
