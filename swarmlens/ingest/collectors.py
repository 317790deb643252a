"""Merge sightings from two collectors, each of which may have missing or corrupt rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.functions.dates import DAY_FIELDS, collect_distinct_dates, split_date
from swarmlens.functions.known import known_or_null
from swarmlens.plans.sightings import filter_valid_sightings
from swarmlens.sources.dated_tables import read_parquet_or_empty, write_by_date
from swarmlens.sources.periods import Dates
from swarmlens.sources.tables import SIGHTINGS
from swarmlens.workspace import estimate_partition_count

_INTRADAY_KEY_COLUMNS = ["hour", "infohash", "peeruid"]


def merge_collectors(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    """Deduplicate both collectors' sightings by peer, torrent, date and hour, adding ``seen_by`` and ``conflict``.

    AS and country come from the same row so they stay consistent. Rows with an AS take priority, then rows with a
    country, then the first collector, then the smallest values. ``conflict`` flags keys with multiple distinct
    ASes or countries. Rows with a missing id, an invalid date or an invalid hour are dropped.
    """
    location_columns = [known_or_null(name) for name in ("asnumber", "country")]
    first_valid, second_valid = (
        filter_valid_sightings(SIGHTINGS.conform(df), "hour").select(
            "date",
            *_INTRADAY_KEY_COLUMNS,
            *location_columns,
            F.lit(collector_id).alias("collector")
        )
        for collector_id, df in enumerate((first_df, second_df), 1)
    )
    combined = first_valid.union(second_valid)
    # Duplicates are in different tables, so aggregating before the shuffle would sort all rows and only widen them.
    merged = (
        combined.repartitionByRange(
            estimate_partition_count(combined), "date", *_INTRADAY_KEY_COLUMNS
        )
        .groupBy("date", *_INTRADAY_KEY_COLUMNS)
        .agg(
            F.expr(
                "min(struct(asnumber IS NULL, country IS NULL, collector, asnumber, country)) AS best"
            ),
            F.expr("elt(bit_or(collector), 'first', 'second', 'both') AS seen_by"),
            F.expr(
                "(min(asnumber) < max(asnumber) OR min(country) < max(country)) <=> true AS conflict"
            ),
        )
    )
    return split_date(
        merged.select(
            "date",
            *_INTRADAY_KEY_COLUMNS,
            "best.asnumber",
            "best.country",
            "seen_by",
            "conflict"
        )
    )


def write_merged_sightings(
    first_df: DataFrame, second_df: DataFrame, out: str
) -> DataFrame:
    """Append the merged sightings to a date-partitioned table and return its rows for the input dates.

    Network jobs can read this table in place of the raw sightings. Existing rows are never updated, so a merge is
    safe to rerun or resume. Only merge a date after both collectors have delivered it.
    """
    merged = merge_collectors(first_df, second_df)
    valid_sightings = filter_valid_sightings(
        SIGHTINGS.conform(first_df).union(SIGHTINGS.conform(second_df)), "hour"
    )
    date_filter = Dates(
        valid_sightings.agg(collect_distinct_dates()).first()[0]
    ).condition()

    def read_target() -> DataFrame:
        return read_parquet_or_empty(first_df.sparkSession, out, merged.schema).filter(
            date_filter
        )

    if read_target().isEmpty():
        write_by_date(merged, out, "append", in_order=True)
    else:
        write_by_date(
            merged.join(
                read_target(), [*DAY_FIELDS, *_INTRADAY_KEY_COLUMNS], "left_anti"
            ),
            out,
            "append",
        )
    return read_target()
