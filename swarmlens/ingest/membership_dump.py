"""Build a torrent network from an undated dump with one ``infohash<TAB>peeruid`` line per membership."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swarmlens.functions.text import split_leading_fields
from swarmlens.ingest.edge_lines import quarantine
from swarmlens.operators.joins import attach
from swarmlens.operators.projection import project
from swarmlens.plans.sightings import DEFAULT_CAP, within_cap
from swarmlens.sources.edge_files import read_edge_list, read_lines, write_edge_list


def parse_membership_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column into ``infohash, peeruid``, with a ``reason`` for invalid lines."""
    fields = split_leading_fields(F.col("line"), 2)
    reason = F.expr("""CASE
            WHEN peeruid IS NULL THEN 'too_few_fields'
            WHEN infohash = '' THEN 'no_torrent'
            WHEN peeruid = '' THEN 'no_peer'
        END""")
    parsed = lines.withColumns(
        {"infohash": F.get(fields, 0), "peeruid": F.get(fields, 1)}
    )
    return parsed.withColumn("reason", reason)


def membership_network(memberships: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Build ``src, dst, weight`` torrent edges. A dump has no activity feed, so ``cap`` applies to its own counts."""
    deduplicated = memberships.select("peeruid", "infohash").distinct()
    eligible_peers = (
        deduplicated.groupBy("peeruid").count().filter(within_cap(cap, "count"))
    )
    eligible_memberships = attach(
        deduplicated, eligible_peers, ["peeruid"], "left_semi"
    )
    return project(eligible_memberships, "peeruid", "infohash", weight=F.count("*"))


def write_membership_network(
    spark: SparkSession, source: str | DataFrame, out: str, *, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Write ``<out>/edges`` and ``<out>/quarantine`` from a dump path or DataFrame of lines, and return the edges."""
    parsed = parse_membership_lines(
        source if isinstance(source, DataFrame) else read_lines(spark, source)
    )
    write_edge_list(
        membership_network(parsed.filter("reason IS NULL"), cap), f"{out}/edges"
    )
    rejected = parsed.filter("reason IS NOT NULL").drop("infohash", "peeruid")
    quarantine(rejected, f"{out}/quarantine")
    return read_edge_list(spark, f"{out}/edges", "string", "bigint")
