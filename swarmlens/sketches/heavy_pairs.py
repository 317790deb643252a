"""Heavy-hitter detection for the edges of a bipartite projection, without counting every pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.operators.joins import attach
from swarmlens.operators.pairs import generate_pairs
from swarmlens.workspace import materialize

_SKETCH_ROWS = 3
_COUNTERS_PER_HEAVY_PAIR = 8


def find_heavy_pairs(
    members: DataFrame, group_cols: Sequence[str], node_col: str, one_in: int = 5000
) -> DataFrame:
    """Find the ``src, dst`` pairs whose co-occurrence count is at least ``1 / one_in`` of ``total_weight``.

    The total is derived from the group sizes. Nodes in fewer groups than the threshold can't be in a heavy pair and
    are pruned before pair generation. The remaining pairs populate a count-min sketch whose size depends only on
    ``one_in``. The sketch never underestimates, so pairs with a counter below the threshold are safely dropped. A
    second pass counts the remaining candidates, so ``weight_estimate`` is exact. Only these pairs are shuffled.
    """
    members = materialize(members)
    total = (
        members.groupBy(*group_cols)
        .count()
        .selectExpr("coalesce(sum(count * (count - 1) DIV 2), 0)")
        .first()[0]
    )
    is_heavy = F.col("count") >= -(-total // one_in)
    frequent = attach(
        members,
        members.groupBy(node_col).count().filter(is_heavy),
        [node_col],
        "left_semi",
    )
    pairs = generate_pairs(frequent, group_cols, node_col).select(
        "src", "dst", F.xxhash64("src", "dst").alias("pair")
    )

    width = _COUNTERS_PER_HEAVY_PAIR * one_in
    counters = [
        row * width + F.pmod(F.xxhash64("pair", F.lit(row)), F.lit(width))
        for row in range(_SKETCH_ROWS)
    ]
    sketch = (
        pairs.select(F.explode(F.array(*counters)).alias("counter"))
        .groupBy("counter")
        .count()
    )
    # Safe to broadcast: each sketch row sums to at most the total, so at most one_in of its counters are heavy.
    heavy_counters = F.broadcast(materialize(sketch.filter(is_heavy).select("counter")))
    for counter in counters:
        pairs = pairs.join(heavy_counters, counter == F.col("counter"), "left_semi")
    heavy_pairs = pairs.groupBy("src", "dst").count().filter(is_heavy)
    return heavy_pairs.selectExpr(
        "src", "dst", f"{total}L AS total_weight", "count AS weight_estimate"
    )
