"""Data quality reports on consistency between crawl tables and the rows that jobs drop due to mismatches."""

import json
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.functions.dates import HOURS_PER_DAY, with_date_column
from swarmlens.functions.known import known_or_null
from swarmlens.operators.joins import attach, prevent_broadcast
from swarmlens.operators.ranking import exact_median
from swarmlens.plans.sightings import (
    DEFAULT_CAP,
    PEER_DAY,
    admissions,
    has_ids,
    compute_peer_activity,
    within_cap,
)
from swarmlens.plans.swarms import swarm_sizes
from swarmlens.plans.trackers import usable_reports
from swarmlens.sources.crawl import Crawl


def audit_period(crawl: Crawl, cap: int = DEFAULT_CAP) -> DataFrame:
    """Report each table's row count per date, and whether that date's networks are ``ready`` to be built.

    A date is ready if it has sightings in all 24 hours, a sighted peer within the cap and a usable tracker report.
    If the crawl period is bounded, every date in it gets a row. Otherwise, only dates present in the data do.
    """
    peer_days = (
        with_date_column(crawl.sightings)
        .select(*PEER_DAY, known_or_null("hour"))
        .groupBy(*PEER_DAY)
        .agg(
            F.count("*").alias("sightings"),
            F.expr("bit_or(shiftleft(1, hour)) AS hour_bits"),
        )
    )
    eligible_peers = (
        admissions(crawl, cap).distinct().withColumn("admitted_peers", F.lit(1))
    )
    metric_dfs = [
        attach(peer_days, prevent_broadcast(eligible_peers), PEER_DAY, "left"),
        with_date_column(crawl.activity).selectExpr("date", "1 AS activity_rows"),
        with_date_column(crawl.reports.filter("total <> 0")).selectExpr(
            "date", "1 AS reports"
        ),
    ]
    if crawl.period.is_bounded:
        date_spine = F.from_json(
            F.lit(json.dumps(crawl.period.days(), default=str)), "array<string>"
        )
        metric_dfs.append(
            peer_days.sparkSession.range(1).select(
                F.explode(date_spine.cast("array<date>")).alias("date")
            )
        )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    ).fillna(0)
    daily_counts = combined.groupBy("date").agg(
        *(
            F.sum(name).alias(name)
            for name in ("sightings", "activity_rows", "reports")
        ),
        F.expr("bigint(bit_count(bit_or(hour_bits))) AS hours"),
        F.count("peeruid").alias("peers"),
        F.sum("admitted_peers").alias("admitted_peers"),
    )
    return daily_counts.withColumn(
        "ready",
        F.expr(f"hours = {HOURS_PER_DAY} AND admitted_peers > 0 AND reports > 0"),
    )


def reconcile_activity(crawl: Crawl, cap: int = DEFAULT_CAP) -> DataFrame:
    """Reconcile the activity feed's torrent counts with the sightings for each date.

    ``cap_differs`` counts the peers whose eligibility would change if the cap were applied to the sightings instead.
    """
    reported = (
        with_date_column(crawl.activity.dropna(subset=["peeruid", "shared"]))
        .groupBy(*PEER_DAY)
        .agg(
            F.min("shared").alias("lowest"),
            F.max("shared").alias("highest"),
            F.bool_or(within_cap(cap)).alias("is_admitted"),
        )
    )
    observed = compute_peer_activity(crawl).withColumnRenamed("shared", "seen")
    status = F.expr("""CASE
            WHEN lowest IS NULL THEN 'unreported'
            WHEN seen IS NULL THEN 'unseen'
            WHEN lowest <> highest THEN 'conflict'
            WHEN lowest = seen THEN 'equal'
            WHEN lowest > seen THEN 'higher'
            ELSE 'lower'
        END""")
    eligibility_differs = F.col("is_admitted").eqNullSafe(True) != within_cap(
        cap, "seen"
    ).eqNullSafe(True)
    return (
        reported.join(observed, PEER_DAY, "full")
        .groupBy("date", status.alias("status"))
        .agg(
            F.count("*").alias("peers"),
            F.count_if(eligibility_differs).alias("cap_differs"),
        )
    )


def compute_input_funnel(crawl: Crawl, cap: int = DEFAULT_CAP) -> DataFrame:
    """Count the sightings that the leecher-adjusted traffic job uses or drops, by date and drop reason."""
    swarm_keys = ["date", "infohash"]
    sighting_counts = (
        with_date_column(crawl.sightings)
        .groupBy(
            *swarm_keys,
            "peeruid",
            known_or_null("asnumber").isNotNull().alias("has_as"),
        )
        .agg(F.count("*").alias("sightings"))
    )
    activity = (
        with_date_column(crawl.activity)
        .groupBy(*PEER_DAY)
        .agg(F.count_if(within_cap(cap)).alias("admissions"))
    )
    listed_torrents = crawl.torrents.selectExpr(
        "info_hash AS infohash", "true AS is_listed"
    ).distinct()
    reported_swarms = (
        usable_reports(crawl.reports)
        .selectExpr(*swarm_keys, "true AS is_reported")
        .distinct()
    )
    for lookup, join_keys in (
        (activity, PEER_DAY),
        (listed_torrents, ["infohash"]),
        (reported_swarms, swarm_keys),
    ):
        sighting_counts = attach(sighting_counts, lookup, join_keys, "left")
    outcome = (
        F.when(~has_ids(), "no_id")
        .when(F.col("admissions").isNull(), "no_activity")
        .when(F.col("admissions") == 0, "outside_cap")
        .when(~F.col("has_as"), "unknown_as")
        .when(F.col("is_listed").isNull(), "unlisted")
        .when(F.col("is_reported").isNull(), "unreported")
        .otherwise("used")
    )
    return sighting_counts.groupBy("date", outcome.alias("outcome")).agg(
        F.sum("sightings").alias("sightings"),
        F.count_distinct("peeruid").alias("peers"),
        F.count_distinct("infohash").alias("torrents"),
    )


def tracker_coverage(crawl: Crawl) -> DataFrame:
    """Compare each daily swarm's observed peer count with the median size reported by trackers."""
    swarm_keys = ["date", "infohash"]
    reported_sizes = exact_median(
        usable_reports(crawl.reports), swarm_keys, "total"
    ).toDF(*swarm_keys, "reports", "reported_peers")
    return (
        swarm_sizes(crawl, None)
        .join(reported_sizes, swarm_keys, "full")
        .fillna(0, ["peers", "reports"])
        .withColumn("coverage", F.try_divide("peers", "reported_peers"))
    )
