"""Validation and loading of raw sightings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swarmlens.functions.dates import calendar_date, collect_distinct_dates
from swarmlens.functions.known import known_or_null
from swarmlens.sources.dated_tables import read_parquet_or_empty, write_by_date
from swarmlens.sources.periods import Dates
from swarmlens.sources.tables import SIGHTINGS
from swarmlens.workspace import write_scratch_table

INFOHASH_PATTERN = r"\A[0-9a-fA-F]{40}\z"


def sighting_rejection_reason() -> Column:
    """Return a sighting's first validation failure, or null if it is valid. An unknown AS or country is allowed."""
    return (
        F.when(calendar_date().isNull(), "bad_date")
        .when(
            F.expr("coalesce(infohash, '') = '' OR coalesce(peeruid, '') = ''"), "no_id"
        )
        .when(~F.col("infohash").rlike(INFOHASH_PATTERN), "bad_infohash")
        .when(known_or_null("hour").isNull(), "bad_hour")
    )


def load_sightings(raw_df: DataFrame, out: str) -> DataFrame:
    """Deduplicate sightings, then append valid rows to ``<out>/sightings`` and invalid rows to ``<out>/quarantine``.

    Existing rows are skipped, so a load is safe to rerun or resume. Returns ``obs_date, status, sightings`` counts
    covering every row of ``raw_df``. The status is a rejection reason, ``loaded``, or ``repeat``
    for duplicates of a valid row.
    """
    raw_df = SIGHTINGS.conform(raw_df)
    spark = raw_df.sparkSession
    columns = raw_df.columns
    deduplicated_df = (
        raw_df.groupBy(*columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("status", sighting_rejection_reason())
    )
    staged = write_scratch_table(
        deduplicated_df, dates=collect_distinct_dates(calendar_date())
    )

    existing_df = read_parquet_or_empty(spark, f"{out}/sightings", raw_df.schema)
    existing_df = existing_df.filter(Dates(staged.metrics["dates"]).condition())
    valid_df = staged.rows.filter("status IS NULL").select(*columns)
    write_by_date(
        _null_safe_anti_join(valid_df, existing_df, columns),
        f"{out}/sightings",
        "append",
    )

    quarantined_df = read_parquet_or_empty(
        spark, f"{out}/quarantine", staged.rows.schema
    )
    invalid_df = staged.rows.filter("status IS NOT NULL")
    _null_safe_anti_join(invalid_df, quarantined_df, columns).hint(
        "rebalance"
    ).write.mode("append").parquet(f"{out}/quarantine")

    status_counts = F.expr(
        "stack(2, coalesce(status, 'loaded'), 1L, coalesce(status, 'repeat'), copies - 1)"
    )
    return (
        staged.rows.select(
            calendar_date().alias("obs_date"),
            status_counts.alias("status", "sightings"),
        )
        .filter("sightings > 0")
        .groupBy("obs_date", "status")
        .agg(F.sum("sightings").alias("sightings"))
    )


def _null_safe_anti_join(
    df: DataFrame, existing_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    return df.join(
        existing_df,
        [df[key].eqNullSafe(existing_df[key]) for key in join_keys],
        "left_anti",
    )
