"""Approximate quantiles of swarm sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.plans.sightings import DEFAULT_CAP, Cap
from swarmlens.plans.swarms import swarm_sizes
from swarmlens.sources.crawl import Crawl

PERCENTILES = (50, 75, 90, 99)


def compute_size_quantiles(
    crawl: Crawl,
    cap: Cap = DEFAULT_CAP,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return ``date, percentile, swarms, peers``, using sizes observed that day with rank error <= ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "peers", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        swarm_sizes(crawl, cap)
        .groupBy("date")
        .agg(F.count("*").alias("swarms"), quantiles.alias("sizes"))
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("index", "percentile")
        )
        .selectExpr("date", "percentile", "swarms", "sizes[index] AS peers")
    )
