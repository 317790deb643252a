"""Weighted one-mode projection of bipartite node-group memberships onto node-node edges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swarmlens.operators.pairs import generate_pairs


def project(
    members: DataFrame,
    group_col: str,
    node_col: str,
    *,
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
    constants: Sequence[str] = (),
    few_nodes: bool = False,
    **weights: Column,
) -> DataFrame:
    """Build one graph per value of ``by``, with an edge ``src < dst`` between nodes that share a group.

    Each of the ``weights`` is an aggregate over the groups that the two nodes share. It can reference the columns
    that :func:`generate_pairs` derives from ``carry`` and ``constants``.
    """
    pairs = generate_pairs(
        members,
        [group_col, *by],
        node_col,
        carry=carry,
        constants=constants,
        few_nodes=few_nodes,
    )
    return pairs.groupBy(*by, "src", "dst").agg(
        *(weight.alias(name) for name, weight in weights.items())
    )


def project_weighted(
    df: DataFrame, group_col: str, node_col: str, member_col: str
) -> DataFrame:
    """Project a DataFrame onto pairs of ``node_col`` values, with the three edge weights that the networks use.

    Within a group, let ``p`` be a node's distinct member count and ``P`` the sum of all ``p``. Over the
    groups that two nodes share, ``shared_groups`` is the group count, ``overlap`` sums the smaller ``p``, and
    ``mixing`` sums ``p_src * p_dst / P``. Rows with a null in any of the three input columns are dropped.
    """
    valid_rows = (
        df.select(group_col, node_col, member_col)
        .toDF("group", "node", "member")
        .dropna()
    )
    member_counts = valid_rows.groupBy("group", "node").agg(
        F.count_distinct("member").alias("members")
    )
    return project(
        member_counts.withColumn(
            "group_members", F.sum("members").over(Window.partitionBy("group"))
        ),
        "group",
        "node",
        carry=["members"],
        constants=["group_members"],
        shared_groups=F.count("*"),
        overlap=F.sum(F.least("src_members", "dst_members")),
        mixing=F.sum(
            F.col("src_members").cast("double")
            * F.col("dst_members")
            / F.col("group_members")
        ),
    )
