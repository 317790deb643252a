"""Join helpers for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum stored bytes per shuffle partition for a safe hash join; the in-memory hash table is many times larger.
_MAX_HASH_JOIN_BYTES = 4 * 2**20


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Add a join hint that stops Spark from broadcasting ``df``.

    Use this for a join side that grows with the data but compresses to below the broadcast threshold. Selects a
    shuffle hash join if the estimated size allows, and otherwise a sort-merge join, which can spill to disk.
    """
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint(
        "shuffle_hash"
        if int(str(estimated_bytes)) <= num_partitions * _MAX_HASH_JOIN_BYTES
        else "merge"
    )


def attach(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has one row per key.

    Adaptive query execution (AQE) broadcasts ``lookup_df`` if its runtime size is small, and otherwise splits the
    skewed partitions of ``df``. Skew optimisation only applies when the join has its own shuffle on both sides and
    no downstream operator relies on its partitioning, which rules out the usual "aggregate, then join back".
    Adding a hash of the keys as an extra join key gives the join its own partitioning, so it always qualifies.
    """
    key_hash = F.xxhash64(*join_keys).alias("_key_hash")
    joined_df = df.select("*", key_hash).join(
        lookup_df.select("*", key_hash), ["_key_hash", *join_keys], how
    )
    return joined_df.drop("_key_hash")


def join_vertex_attributes(
    edges: DataFrame,
    vertices: DataFrame,
    vertex_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Join vertex attributes to both endpoints of each edge, as ``src_<name>`` and ``dst_<name>``."""
    attribute_cols = [
        name for name in vertices.columns if name not in (vertex_col, *group_cols)
    ]
    for endpoint in ("src", "dst"):
        renames = {
            vertex_col: endpoint,
            **{name: f"{endpoint}_{name}" for name in attribute_cols},
        }
        edges = attach(
            edges, vertices.withColumnsRenamed(renames), [*group_cols, endpoint]
        )
    return edges
