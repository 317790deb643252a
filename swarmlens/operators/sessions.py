"""Gap-based sessionization of hourly activity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swarmlens.functions.dates import hour_index_to_date, hour_index_to_hour

MAX_GAP_HOURS = 2


def with_session_start(
    df: DataFrame, keys: Sequence[str], max_gap_hours: int = MAX_GAP_HOURS
) -> DataFrame:
    """Add ``start``, the hour index at which each row's session began.

    Duplicate ``hour_index`` values within a key are allowed. Without duplicates, the size of each window partition
    is bounded by the number of hours in the period.
    """
    window = Window.partitionBy(*keys).orderBy("hour_index")
    hour_index = F.col("hour_index")
    is_same_session = hour_index - F.lag(hour_index).over(window) <= max_gap_hours
    with_starts = df.withColumn(
        "start", F.when(is_same_session, None).otherwise(hour_index)
    )
    return with_starts.withColumn("start", F.max("start").over(window))


def session_span_columns() -> list[Column]:
    """Derive ``start_date, start_hour, span_hours`` from the hour indexes ``start`` and ``end``."""
    start = F.col("start")
    return [
        hour_index_to_date(start).alias("start_date"),
        hour_index_to_hour(start).alias("start_hour"),
        (F.col("end") - start + 1).alias("span_hours"),
    ]
