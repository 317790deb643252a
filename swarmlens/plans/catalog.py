"""Torrent sizes from the catalog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.functions.traffic import GIB, UNIT_BYTES, size_in_bytes


def get_catalog_sizes(
    torrents: DataFrame, unit_bytes: Mapping[str, int] = UNIT_BYTES
) -> DataFrame:
    """Return each torrent's ``size_bytes``, with data quality counts for its catalog entries.

    Identical entries are deduplicated. Conflicting entries (``versions``) are summed, which inflates
    traffic estimates, while ``other_units`` and ``null_sizes`` deflate them.
    """
    size = F.col("torrent_size")
    unit = F.col("size_unit")
    entries = torrents.filter(F.col("info_hash").isNotNull()).distinct()
    return entries.groupBy("info_hash").agg(
        F.sum(size_in_bytes(size, unit, unit_bytes)).alias("size_bytes"),
        F.count("*").alias("versions"),
        F.count_if(unit.isNull() | ~unit.isin(*unit_bytes)).alias("other_units"),
        F.count_if(size.isNull()).alias("null_sizes"),
    )


def get_sizes_in_gib(
    torrents: DataFrame, unit_bytes: Mapping[str, int] = UNIT_BYTES
) -> DataFrame:
    """Return ``infohash, size_gib`` for every torrent in the catalog."""
    return get_catalog_sizes(torrents, unit_bytes).select(
        F.col("info_hash").alias("infohash"),
        (F.col("size_bytes") / GIB).alias("size_gib"),
    )
