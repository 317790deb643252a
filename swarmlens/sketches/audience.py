"""Approximate distinct peer counts over any date range, using one HyperLogLog sketch per country and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.functions.dates import DAY_FIELDS, split_date
from swarmlens.plans.sightings import filter_valid_sightings
from swarmlens.sources.crawl import Crawl
from swarmlens.sources.dated_tables import read_parquet_or_empty, write_by_date

# A sketch takes at most 2 ** 14 bytes and has a standard error of 0.8%.
PRECISION = 14

LEVELS = {
    "day": ["country", *DAY_FIELDS],
    "month": ["country", "year", "month"],
    "country": ["country"],
    "all": [],
}


def add_daily_sketches(crawl: Crawl, output_path: str) -> DataFrame:
    """Append ``country, year, month, day, sketch`` rows to a date-partitioned table and return the full table.

    Merging sketches deduplicates peers, so late-arriving or replayed data is safe to append.
    """
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("peeruid"), PRECISION).alias("sketch")
    sketches = split_date(
        filter_valid_sightings(crawl.sightings, "country")
        .groupBy("country", "date")
        .agg(sketch)
    )
    write_by_date(sketches, output_path, "append")
    return read_parquet_or_empty(sketches.sparkSession, output_path, sketches.schema)


def roll_up(sketches: DataFrame) -> DataFrame:
    """Return ``level, country, year, month, day, peers_estimate`` at all ``LEVELS`` without scanning sightings."""
    level = F.expr("""CASE
            WHEN day IS NOT NULL THEN 'day'
            WHEN month IS NOT NULL THEN 'month'
            WHEN country IS NOT NULL THEN 'country'
            ELSE 'all'
        END""")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("peers_estimate")
    aggregated = sketches.groupingSets(list(LEVELS.values()), *LEVELS["day"]).agg(
        estimate
    )
    return aggregated.select(level.alias("level"), "*")
