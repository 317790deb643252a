"""Contract near-duplicate clusters in oversized blocks of the Jaccard join, in time linear in the cluster size.

One edge per set is enough to determine connectivity, so every member of an oversized block is compared with a
representative. Members linked to it form a cluster and don't need pairwise comparison. Jaccard distance satisfies the
triangle inequality, so any other member can link to the cluster only if it lies within the cluster radius plus the
distance threshold. Only these boundary members are still compared with the cluster. The rest of the block may go
through another iteration. Connected components are preserved regardless of which representatives are chosen.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.operators.joins import attach, prevent_broadcast
from swarmlens.workspace import materialize, write_scratch_table

# Reprocess a block only if it shrank by at least 1 / _MIN_PROGRESS, which keeps the iteration count logarithmic.
_MIN_PROGRESS = 16
# Floating-point tolerance, so that pairs exactly at the bound aren't pruned.
_EPSILON = 1e-9


def contract_oversized_blocks(
    entries: DataFrame,
    fetch_shingles: Callable[[DataFrame], DataFrame],
    percent: int,
    size_threshold: float,
) -> tuple[DataFrame, DataFrame]:
    """Contract the blocks with more than ``size_threshold`` members in ``node, block, n_shingles, commonness``.

    ``fetch_shingles`` loads ``node, shingles`` for the given nodes. Returns the updated entries
    ``node, block, n_shingles, in_crowd``, where pairs of ``in_crowd`` members can be skipped, and the ``node, root``
    edges that preserve their connectivity.
    """
    finalized = []
    edges = [entries.selectExpr("node", "node AS root").limit(0)]
    shingle_sets = None
    while (
        oversized := write_scratch_table(
            _select_representatives(entries, size_threshold), count=F.count("*")
        )
    ).metrics["count"]:
        finalized.append(
            _to_block_entries(
                attach(entries, oversized.rows.select("block"), ["block"], "left_anti")
            )
        )
        candidates = materialize(
            attach(entries, oversized.rows, ["block"]).withColumn(
                "root", F.explode("root")
            )
        )
        shingle_sets = shingle_sets or write_scratch_table(
            fetch_shingles(candidates.select("node"))
        )
        distances = materialize(
            attach(
                candidates,
                _compute_root_distances(candidates, shingle_sets.rows, percent),
                ["node", "root"],
            )
        )
        members = write_scratch_table(
            _assign_best_root(distances, percent, size_threshold),
            unfinished=F.count_if("goes_on"),
        )

        edges.append(members.rows.filter("is_linked").select("node", "root"))
        finalized.append(
            _to_block_entries(
                members.rows.filter("at_rim"),
                f"xxhash64(block, {len(edges)})",
                "is_linked",
            )
        )
        finalized.append(
            _to_block_entries(members.rows.filter("NOT is_linked AND NOT goes_on"))
        )
        entries = members.rows.filter("goes_on").select(entries.columns)
        if not members.metrics["unfinished"]:
            break
    if shingle_sets:
        shingle_sets.discard()
    return (
        reduce(DataFrame.union, finalized, _to_block_entries(entries)),
        reduce(DataFrame.union, edges).distinct(),
    )


def _to_block_entries(
    members: DataFrame, block_expr: str = "block", in_cluster_expr: str = "false"
) -> DataFrame:
    return members.selectExpr(
        "node", f"{block_expr} AS block", "n_shingles", f"{in_cluster_expr} AS in_crowd"
    )


def _select_representatives(entries: DataFrame, size_threshold: int) -> DataFrame:
    """Return ``block, size, root`` for each oversized block, with up to two candidate representatives in ``root``.

    The first is the set with the most frequent prefix shingles, which is the cluster's source document if present.
    The second is chosen pseudo-randomly, in case the first is outside the cluster. Blocks that contain the same
    cluster usually select the same candidates.
    """
    roots = "array_distinct(array(max_by(node, commonness + hash(node) / 1e15), max_by(node, xxhash64(node)))) AS root"
    return (
        entries.groupBy("block")
        .agg(F.count("*").alias("size"), F.expr(roots))
        .filter(F.col("size") > size_threshold)
    )


def _compute_root_distances(
    candidates: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Compute ``node, root, distance, is_linked`` once per pair, even if the pair occurs in several blocks."""
    pairs = candidates.select("node", "root").distinct()
    root_sets = attach(
        shingle_sets, candidates.selectExpr("root AS node").distinct(), ["node"]
    ).toDF("root", "of_root")
    joined = attach(
        pairs.join(prevent_broadcast(shingle_sets), "node"), root_sets, ["root"]
    )
    overlaps = joined.selectExpr(
        "node",
        "root",
        "size(array_intersect(shingles, of_root)) AS shared",
        "size(shingles) + size(of_root) AS total",
    )
    return overlaps.selectExpr(
        "node",
        "root",
        "1 - shared / (total - shared) AS distance",
        f"100L * shared >= {percent}L * (total - shared) AS is_linked",
    )


def _assign_best_root(
    distances: DataFrame, percent: int, size_threshold: int
) -> DataFrame:
    """Keep each block's rows for the candidate root with the largest cluster, and add ``at_rim`` and ``goes_on``.

    ``at_rim`` flags members on either side of the cluster boundary that could link across it. ``goes_on`` flags
    members to process in the next iteration.
    """
    clusters = distances.groupBy("block", "root").agg(
        F.count_if("is_linked").alias("crowd"),
        F.expr("max(distance) FILTER (WHERE is_linked) AS radius"),
        F.expr("min(distance) FILTER (WHERE NOT is_linked) AS nearest_outside"),
    )
    largest = clusters.groupBy("block").agg(
        F.max(F.struct("crowd", "root", "radius", "nearest_outside")).alias("ball")
    )
    min_cross_distance = "if(is_linked, nearest_outside - distance, distance - radius)"
    return attach(
        distances, largest.select("block", "ball.*"), ["block", "root"]
    ).selectExpr(
        *distances.columns,
        f"coalesce({min_cross_distance} <= {1 - percent / 100 + _EPSILON}D, false) AS at_rim",
        f"NOT is_linked AND size - crowd > {size_threshold} AND crowd * {_MIN_PROGRESS} >= size AND crowd > {size_threshold} "
        "AS goes_on",
    )
