"""Derived tables that are computed once per crawl and read by downstream jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.functions.dates import DAY_FIELDS, split_date
from swarmlens.functions.known import known_or_null
from swarmlens.operators.joins import attach
from swarmlens.plans.sightings import (
    DEFAULT_CAP,
    compute_peer_activity,
    filter_valid_sightings,
)
from swarmlens.plans.swarms import count_peers_by_location, join_tracker_totals
from swarmlens.sources.crawl import Crawl
from swarmlens.sources.dated_tables import read_parquet_or_empty, write_by_date
from swarmlens.workspace import materialize

SWARM_METRIC_COLUMNS = ("swarm_peers", "size_gib", "seeders", "leechers")


def write_activity(crawl: Crawl, out: str) -> DataFrame:
    """Write a peer activity table computed from the sightings, for crawls with no activity feed.

    Use it with ``Crawl.from_folder(spark, folder, activity=out)``.
    """
    return _write(compute_peer_activity(crawl), out)


def write_swarm_records(crawl: Crawl, out: str, *, cap: int = DEFAULT_CAP) -> DataFrame:
    """Write one record per daily swarm with its size, tracker totals and a sorted ``ases`` array.

    The array has one entry per AS rather than per peer, so it stays small even for the largest swarms.
    """
    swarms = join_tracker_totals(count_peers_by_location(crawl, cap, "asnumber"), crawl)
    ases = F.sort_array(F.collect_list(F.struct("asnumber", "peers"))).alias("ases")
    return _write(
        swarms.groupBy("date", "infohash", *SWARM_METRIC_COLUMNS).agg(ases), out
    )


def explode_swarm_members(records: DataFrame) -> DataFrame:
    """Flatten swarm records to one row per AS, with its 1-based ``position`` in the ``ases`` array."""
    return records.select(
        "*", F.posexplode("ases").alias("index", "member")
    ).selectExpr(
        *DAY_FIELDS,
        "infohash",
        "member.asnumber",
        "index + 1 AS position",
        "member.peers",
        *SWARM_METRIC_COLUMNS
    )


def infer_home_countries(crawl: Crawl) -> DataFrame:
    """Infer each AS's ``home_country`` as the one with the most peers, and count the sightings that can be imputed.

    ``home_share`` and the ``countries`` count indicate how reliable the inference is.
    """
    sightings = filter_valid_sightings(crawl.sightings, "asnumber").withColumn(
        "country", known_or_null("country")
    )
    counts = sightings.groupBy("asnumber", "country").agg(
        F.count_distinct("peeruid").alias("peers"), F.count("*").alias("sightings")
    )
    has_country = F.col("country").isNotNull()
    peers_with_country = F.when(has_country, F.col("peers"))
    missing_country_count = F.sum(F.when(has_country, 0).otherwise(F.col("sightings")))
    return counts.groupBy("asnumber").agg(
        F.min(F.when(has_country, F.struct(-F.col("peers"), "country")))[
            "country"
        ].alias("home_country"),
        (F.max(peers_with_country) / F.sum(peers_with_country)).alias("home_share"),
        F.count("country").alias("countries"),
        F.when(F.count("country") > 0, missing_country_count)
        .otherwise(0)
        .alias("fillable"),
    )


def write_imputed_sightings(crawl: Crawl, out: str) -> DataFrame:
    """Write the sightings with a known AS, imputing missing countries, and return the AS-to-country mapping."""
    home_countries = materialize(infer_home_countries(crawl))
    sightings = filter_valid_sightings(crawl.sightings, "asnumber")
    imputed = attach(
        sightings, home_countries.select("asnumber", "home_country"), ["asnumber"]
    ).withColumn(
        "country", F.coalesce(known_or_null("country"), "home_country", "country")
    )
    _write(imputed.select(*sightings.columns), out)
    return home_countries


def _write(df: DataFrame, out: str) -> DataFrame:
    output_df = split_date(df)
    write_by_date(output_df, out)
    return read_parquet_or_empty(df.sparkSession, out, output_df.schema)
