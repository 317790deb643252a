"""Parquet tables partitioned as ``year=Y/month=M/day=D``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swarmlens.functions.dates import DAY_FIELDS
from swarmlens.sources.files import Location


def write_by_date(
    df: DataFrame, path: str, mode: str = "errorifexists", *, in_order: bool = False
) -> None:
    """Write ``df`` partitioned by year, month and day. ``overwrite`` replaces only the partitions present in ``df``.

    Rebalancing writes one file per small partition and splits large partitions across tasks. Set ``in_order`` to
    skip it when the rows are already distributed in date order.
    """
    writer = (df if in_order else df.hint("rebalance", *DAY_FIELDS)).write.partitionBy(
        *DAY_FIELDS
    )
    writer.option("partitionOverwriteMode", "dynamic").mode(mode).parquet(str(path))


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table in ``schema`` column order, or return an empty DataFrame if the path doesn't exist."""
    empty_df = create_empty_df(spark, schema)
    if not Location(spark, path).exists():
        return empty_df
    return spark.read.schema(schema).parquet(str(path)).select(*empty_df.columns)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins with it are optimized away."""
    struct = schema if isinstance(schema, StructType) else f"struct<{schema}>"
    return (
        spark.range(0)
        .select(F.lit(None).cast(struct).alias("row"))
        .select("row.*")
        .limit(0)
    )
