"""Traffic model in which every peer downloads the whole torrent, in equal shares from the peers in its swarm.

With ``p_a`` of a swarm's ``P`` peers in network ``a``, that network downloads ``size * p_a * p_b / P`` from
network ``b``. Traffic is symmetric, and each edge stores the volume for one direction.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

GIB = 2**30

# Bytes per catalog unit. Unit names must match exactly; unrecognized units are treated as bytes.
UNIT_BYTES = {"KB": 2**10, "MB": 2**20, "GB": 2**30}


def size_in_bytes(
    size: Column, unit: Column, unit_bytes: Mapping[str, int] = UNIT_BYTES
) -> Column:
    """Convert a catalog size to bytes, treating a null size as 0."""
    factor = F.lit(1.0)
    for unit_name, bytes_per_unit in unit_bytes.items():
        factor = F.when(unit == unit_name, float(bytes_per_unit)).otherwise(factor)
    return F.coalesce(size.cast("double"), F.lit(0.0)) * factor


def leecher_factor(seeders: Column, leechers: Column) -> Column:
    """Return the fraction of a swarm still downloading, or 0 if there are no seeders to download from."""
    leecher_ratio = F.try_divide(leechers, seeders.cast("double") + leechers)
    return F.coalesce(F.when(seeders != 0, leecher_ratio), F.lit(0.0))


def exchanged_gib(downloading_peers: Column, uploading_peers: Column) -> Column:
    """Estimate the GiB one group of peers downloads from another. Requires ``size_gib`` and ``swarm_peers`` columns."""
    return (
        F.col("size_gib") * downloading_peers * uploading_peers / F.col("swarm_peers")
    )


def leecher_adjusted(gib: Column) -> Column:
    """Scale ``gib`` by the ``leecher_factor`` column to get the volume downloaded by leechers."""
    return gib * F.col("leecher_factor")


def external_gib() -> Column:
    """Estimate the GiB that a row's ``peers`` download from the rest of their swarm."""
    return exchanged_gib(F.col("peers"), F.col("swarm_peers") - F.col("peers"))
