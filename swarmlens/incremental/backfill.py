"""Resumable backfill of daily networks."""

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swarmlens.functions.dates import DAY_FIELDS, split_date
from swarmlens.networks.cooccurrence import country_network
from swarmlens.plans.sightings import DEFAULT_CAP, check_cap
from swarmlens.sources.crawl import Crawl
from swarmlens.sources.edge_files import EdgeTree
from swarmlens.sources.files import Location
from swarmlens.sources.periods import Dates, Months, as_date


def backfill(
    crawl: Crawl,
    out: str,
    year: int,
    first_month: int,
    last_month: int,
    *,
    cap: int = DEFAULT_CAP,
    network: Callable[[Crawl, int], DataFrame] = country_network,
    days_per_step: int = 31,
    max_days: int | None = None,
) -> DataFrame:
    """Write the daily ``network`` for each pending day in a month range.

    Each batch builds ``days_per_step`` days in one query plan and then marks them complete, including empty days.
    Partial output from an interrupted batch is overwritten on retry. ``max_days`` limits the days processed per
    call. Returns the stored ``edges`` count and ``total_weight`` for each completed day in the range.
    """
    months = Months(year, first_month, last_month)
    check_cap(cap)
    spark = crawl.sightings.sparkSession
    completed_days = get_completed_days(spark, out, cap)
    pending_days = [day for day in months.days() if day not in completed_days][
        :max_days
    ]
    for start in range(0, len(pending_days), days_per_step):
        days = pending_days[start : start + days_per_step]
        EdgeTree(spark, out, cap, Dates(days)).write(
            network(crawl.during(Dates(days)), cap), replace=True
        )
        (
            _completion_log_location(spark, out, cap) / f"{days[0]}_{days[-1]}"
        ).publish_text("\n".join(map(str, days)))
        completed_days.update(days)

    weight_type = dict(network(crawl, cap).dtypes)["weight"]
    edges = EdgeTree(spark, out, cap, months).read("string", weight_type)
    daily_totals = edges.groupBy(*DAY_FIELDS).agg(
        F.count("*").alias("edges"), F.sum("weight").alias("total_weight")
    )
    dates = F.lit([str(day) for day in months.days() if day in completed_days]).cast(
        "array<date>"
    )
    date_spine = split_date(spark.range(1).select(F.explode(dates).alias("date")))
    return date_spine.join(daily_totals, list(DAY_FIELDS), "left").fillna(
        0, ["edges", "total_weight"]
    )


def get_completed_days(
    spark: SparkSession, out: str, cap: int = DEFAULT_CAP
) -> set[datetime.date]:
    """Return the days completed by previous backfills into ``out``."""
    log_dir = _completion_log_location(spark, out, cap)
    return {
        as_date(line)
        for entry in log_dir.glob("*")
        for line in (log_dir / entry).read_text().split()
    }


def _completion_log_location(spark: SparkSession, out: str, cap: int) -> Location:
    return Location(spark, out) / f"max_torrents={cap}/_finished"
