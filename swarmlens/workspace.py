"""Scratch space on the cluster's shared storage, and lineage truncation that survives executor loss."""

import math
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from swarmlens.sources.files import Location

# Rows take about 20 times their on-disk size in a hash table or a sort.
_STORED_BYTES_PER_TASK = 8 * 2**20
_MIN_TASK_BYTES = 2**17
_UNKNOWN_SIZE = 2**63 - 1

_scratch_roots: dict[tuple[str, str], Location] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Without the setting it is the session's warehouse, unless that lies on the disk of one machine of a cluster.
    """
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir", "file:")
    if warehouse_dir.startswith("file:") and not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on storage that all executors share"
        )
    return warehouse_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted when the JVM exits."""
    folder = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, folder)
    if cache_key not in _scratch_roots:
        root = Location(spark, folder) / f"swarmlens-{uuid.uuid4().hex}"
        root.make_folder()
        root.remove_on_exit()
        _scratch_roots[cache_key] = root
    return f"{_scratch_roots[cache_key]}/{label}-{uuid.uuid4().hex}"


def release_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch folder immediately. DataFrames backed by it can no longer be read."""
    if root := _scratch_roots.pop(
        (spark.sparkContext.applicationId, get_shared_folder(spark)), None
    ):
        root.remove()


@dataclass(frozen=True)
class Stored:
    """A scratch table and the metrics observed while writing it."""

    rows: DataFrame
    metrics: dict[str, Any]
    _path: str

    def in_session(self, spark: SparkSession) -> "Stored":
        """Return the same table bound to another Spark session, so reads use that session's configuration."""
        return Stored(
            spark.read.schema(self.rows.schema).parquet(self._path),
            self.metrics,
            self._path,
        )

    def discard(self) -> None:
        """Delete the table's files. ``rows`` must not be read afterwards."""
        Location(self.rows.sparkSession, self._path).remove()


def write_scratch_table(
    rows: DataFrame, replaces: Stored | None = None, **metrics: Column
) -> Stored:
    """Write ``rows`` to a scratch table and evaluate the ``metrics`` aggregates in the same pass.

    The ``replaces`` table, such as the previous iteration's state, is deleted after the write.

    Writing a table is preferred to ``checkpoint()`` because it gives the planner accurate size statistics. A
    checkpoint inherits the estimate of the plan it replaces, which is far too small after an ``explode``
    and grows without bound in iterative joins.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    rows.write.parquet(path)
    if replaces is not None:
        replaces.discard()
    return Stored(
        spark.read.schema(rows.schema).parquet(path),
        observation.get if metrics else {},
        path,
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in a scratch table to avoid recomputation in plans that reuse them."""
    return write_scratch_table(rows).rows


def default_partition_count(spark: SparkSession) -> int:
    """Return the partition count for stages whose input size is a poor predictor of their cost."""
    cores = spark.sparkContext.defaultParallelism
    num_partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), cores)
    # Local mode gains nothing from more than a few tasks per core, whereas a cluster may still be scaling up.
    return min(num_partitions, 4 * cores) if _is_local(spark) else num_partitions


def estimate_partition_count(rows: DataFrame, growth: int = 1) -> int:
    """Estimate from source file sizes how many partitions ``rows`` needs for each to fit in memory.

    ``growth`` is the factor by which the row count expands after repartitioning.
    """
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaf_sizes = [
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    ]
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        growth * sum(leaf_sizes) // _MIN_TASK_BYTES,
    )
    known_bytes = sum(size for size in leaf_sizes if size < _UNKNOWN_SIZE)
    return max(2, parallelism, math.ceil(growth * known_bytes / _STORED_BYTES_PER_TASK))


def repartition_by_keys(rows: DataFrame, *keys: str, growth: int = 1) -> DataFrame:
    """Repartition by ``keys`` so later groupings share one shuffle, scaling the partition count with input size."""
    return rows.repartition(estimate_partition_count(rows, growth), *keys)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
