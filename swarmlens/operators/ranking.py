"""Ranks, running totals and medians over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swarmlens.workspace import materialize

Order = Sequence[Column | str]


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    k: int,
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return the first ``k`` rows per group, with a 1-based ``rank`` and ``aggregates`` over the whole group.

    Spark limits each group to ``k`` rows per task before the shuffle, but only if the rank is the only function
    over its window. The aggregates are therefore computed separately and joined to the few remaining rows.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = rows.withColumn("rank", rank).filter(F.col("rank") <= k)
    if not aggregates:
        return top_rows
    return top_rows.join(
        rows.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        ),
        [*keys],
    )


def with_running_total(
    rows: DataFrame, keys: Sequence[str], order_by: Order, value: Column
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``value`` within each ordered group, and ``group_total``.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned evenly, each partition
    is summed independently, and only the per-partition subtotals are combined. The ``keys`` columns must not be
    null. If ``keys`` is empty, all rows form one group.
    """
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    group_window = Window.partitionBy(*keys)
    subtotal = F.col("_subtotal")
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.sum(value).alias("_subtotal"))
        .select(
            *range_keys,
            (F.sum(subtotal).over(group_window.orderBy("_range")) - subtotal).alias(
                "_offset"
            ),
            F.sum(subtotal).over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(offsets, range_keys)
        .withColumn("running", F.col("_offset") + F.sum(value).over(running_window))
        .drop("_range", "_offset")
    )


def with_row_number(rows: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``."""
    numbered = with_running_total(rows, keys, order_by, F.lit(1))
    return numbered.withColumnsRenamed(
        {"running": "position", "group_total": "group_size"}
    )


def exact_median(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the ``count`` and exact ``median`` of non-null values per group, using a distributed histogram."""
    histogram = (
        rows.dropna(subset=[column])
        .groupBy(*keys, column)
        .agg(F.count("*").alias("_copies"))
    )

    def value_at(position: str) -> Column:
        contains_position = F.expr(
            f"{position} BETWEEN running - _copies + 1 AND running"
        )
        return F.max(F.when(contains_position, F.col(column).cast("double")))

    median = (
        value_at("(group_total + 1) DIV 2") + value_at("group_total DIV 2 + 1")
    ) / 2
    return (
        with_running_total(histogram, keys, [column], F.col("_copies"))
        .groupBy(*keys)
        .agg(F.max("group_total").alias("count"), median.alias("median"))
    )
