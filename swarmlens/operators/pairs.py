"""Generate node pairs within each group, using tiles of bounded size to handle skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swarmlens.functions.sampling import uniform
from swarmlens.operators.joins import attach
from swarmlens.workspace import (
    repartition_by_keys,
    materialize,
    default_partition_count,
)

BLOCK_SIZE = 128


def generate_pairs(
    members: DataFrame,
    group_cols: Sequence[str],
    node_col: str,
    *,
    carry: Sequence[str] = (),
    constants: Sequence[str] = (),
    self_pairs: bool = False,
    together: Sequence[str] = (),
    few_nodes: bool = False,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return one row per group and node pair with ``src < dst``, or ``src <= dst`` if ``self_pairs`` is set.

    ``members`` must be deduplicated to one row per group and node. ``carry`` lists member-level columns, which are
    returned as ``src_<name>`` and ``dst_<name>``. ``constants`` lists group-level columns, which keep their names.

    A self-join would generate all n(n-1)/2 pairs of a large group in one task, and adaptive execution would not
    detect the skew because it sees only the n input rows. Instead, each group is hashed into blocks of at most
    roughly ``block_size`` nodes, and each pair of blocks forms a tile. Tiles are assigned to partitions individually,
    so both the arrays a task collects and the pairs it generates from them are bounded regardless of group size.
    Pairs are streamed: a ``groupBy`` on the result partially aggregates them before the next shuffle.

    A group occupies a single partition only while its nodes are counted. That step can spill, and its row count is
    only about the square root of the pair count. Large groups are then repartitioned before being replicated to
    tiles. Set ``few_nodes`` to skip that shuffle when only a few thousand nodes exist, as with countries or ASes.

    Groups with equal values in the ``together`` columns are tiled identically and emit a given pair in the same
    partition. The result then has a ``_task`` column, and a ``groupBy`` that includes it aggregates across those
    groups without a shuffle.
    """
    num_partitions = default_partition_count(members.sparkSession)
    member_struct = F.struct(node_col, *carry)
    counted = _with_node_count(
        members.select(*group_cols, *constants, node_col, *carry), group_cols, together
    )
    counted = counted.filter(F.col("_nodes") >= (1 if self_pairs else 2))
    tiles = (
        _replicate_to_tiles(
            (
                counted
                if few_nodes
                else _repartition_large_groups(
                    counted, group_cols, node_col, block_size
                )
            ),
            node_col,
            block_size,
        )
        .withColumn(
            "_task", _assign_tile_partition(together or group_cols, num_partitions)
        )
        .repartitionById(num_partitions, "_task")
        .groupBy(*group_cols, "_task", "_low", "_high", *constants)
        .agg(
            F.collect_list(F.when(F.expr("_block = _low"), member_struct)).alias(
                "_of_low"
            ),
            F.collect_list(F.when(F.expr("_block > _low"), member_struct)).alias(
                "_of_high"
            ),
        )
    )
    pairs = (
        tiles.selectExpr("*", "explode(_of_low) AS _one")
        .selectExpr("*", "explode(if(_low = _high, _of_low, _of_high)) AS _other")
        .withColumn(
            "_in_order",
            F.expr(
                f"_one.`{node_col}` {'<=' if self_pairs else '<'} _other.`{node_col}`"
            ),
        )
        .filter("_low < _high OR _in_order")
    )
    endpoint_exprs = [
        f"if(_in_order, {first}.`{name}`, {second}.`{name}`) AS `{alias}`"
        for endpoint, first, second in (
            ("src", "_one", "_other"),
            ("dst", "_other", "_one"),
        )
        for name, alias in (
            (node_col, endpoint),
            *((name, f"{endpoint}_{name}") for name in carry),
        )
    ]
    return pairs.selectExpr(
        *(f"`{name}`" for name in (*group_cols, *constants)),
        *endpoint_exprs,
        *(["_task"] if together else []),
    )


def generate_striped_pairs(
    members: DataFrame,
    group_col: str,
    node_col: str,
    by: Sequence[str],
    num_stripes: int,
    *,
    carry: Sequence[str] = (),
    constants: Sequence[str] = (),
    self_pairs: bool = False,
) -> DataFrame:
    """Generate the same pairs as :func:`generate_pairs`, partitioned for aggregation across groups.

    Intended for low-cardinality nodes such as countries or ASes. For each value of ``by``, pairs are hashed by
    ``src`` into ``num_stripes`` stripes. Each group is replicated as one row of arrays to every stripe it has pairs
    in, so shuffle size scales with the number of members rather than pairs. A subsequent ``groupBy`` that includes
    ``by`` and ``_stripe`` needs no shuffle.
    """
    fields = [node_col, *carry]
    stripe_expr = f"pmod(hash(_node), {num_stripes})"
    dst_offset = 1 if self_pairs else 2
    grouped = members.groupBy(group_col, *by, *constants).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("_all")
    )
    src_nodes_expr = f"slice(_all.`{node_col}`, 1, size(_all) + 1 - {dst_offset})"
    replicated = grouped.select(
        *by,
        *constants,
        *(f"_all.`{name}`" for name in fields),
        F.expr(
            f"explode(array_distinct(transform({src_nodes_expr}, _node -> {stripe_expr}))) AS _stripe"
        ),
    )
    pairs = (
        repartition_by_keys(replicated, *by, "_stripe", growth=4)
        .selectExpr("*", f"posexplode(`{node_col}`) AS (_at, _node)")
        .filter(f"{stripe_expr} = _stripe")
        .selectExpr(
            "*",
            f"posexplode(slice(`{node_col}`, _at + {dst_offset}, size(`{node_col}`))) AS (_step, dst)",
        )
    )
    index_exprs = {"src": "_at", "dst": f"_at + _step + {dst_offset - 1}"}
    carry_exprs = [
        f"`{name}`[{index}] AS `{endpoint}_{name}`"
        for endpoint, index in index_exprs.items()
        for name in carry
    ]
    return pairs.selectExpr(
        *(f"`{name}`" for name in (*by, *constants)),
        "_stripe",
        "_node AS src",
        "dst",
        *carry_exprs,
    )


def _with_node_count(
    members: DataFrame, group_cols: Sequence[str], together: Sequence[str]
) -> DataFrame:
    """Add ``_nodes``: the group size, or the maximum size among groups with the same ``together`` values."""
    if not together:
        return members.withColumn(
            "_nodes", F.count("*").over(Window.partitionBy(*group_cols))
        )
    members = materialize(members)
    max_sizes = (
        members.groupBy(*group_cols)
        .count()
        .groupBy(*together)
        .agg(F.max("count").alias("_nodes"))
    )
    return attach(members, max_sizes, together)


def _repartition_large_groups(
    members: DataFrame, group_cols: Sequence[str], node_col: str, block_size: int
) -> DataFrame:
    """Repartition the members of groups larger than ``block_size`` without shuffling the other groups."""
    large_groups = members.filter(F.col("_nodes") > block_size).repartition(
        default_partition_count(members.sparkSession), *group_cols, node_col
    )
    return members.filter(F.col("_nodes") <= block_size).union(large_groups)


def _replicate_to_tiles(
    members: DataFrame, node_col: str, block_size: int
) -> DataFrame:
    """Hash each member to a ``_block`` out of ``_blocks`` and replicate it to that block's tiles (``_low, _high``)."""
    num_blocks = F.expr(f"int(pow(2, ceil(log2(ceil(_nodes / {block_size})))))")
    return (
        members.withColumns(
            {"_blocks": num_blocks, "_block": F.pmod(F.hash(node_col), num_blocks)}
        )
        .selectExpr("*", "explode(sequence(0, _blocks - 1)) AS _partner")
        .selectExpr(
            "*",
            "least(_block, _partner) AS _low",
            "greatest(_block, _partner) AS _high",
        )
    )


def _assign_tile_partition(group_cols: Sequence[str], num_partitions: int) -> Column:
    """Return a partition ID for each tile, balancing the number of pairs across partitions.

    A group's tiles map to consecutive partition ranges sized by their share of the pairs, and each tile goes to a
    random partition in its range. Block counts are powers of two, so the tiles of large groups align and a given
    pair lands in the same few partitions. This allows partial aggregation before the shuffle, which would have
    little effect if the tiles were scattered over thousands of partitions.
    """
    range_start = F.expr("(pow(_high, 2) + 2 * _low) / pow(_blocks, 2)")
    range_length = F.expr("if(_low = _high, 1, 2) / pow(_blocks, 2)")
    return ((range_start + uniform(*group_cols) * range_length) * num_partitions).cast(
        "int"
    )


def symmetrize_edges(edges: DataFrame, src_alias: str, dst_alias: str) -> DataFrame:
    """Return each edge in both directions, renaming ``src`` and ``dst`` to ``src_alias`` and ``dst_alias``."""
    endpoints = F.expr(
        "inline(array(struct(src AS a, dst AS b), struct(dst AS a, src AS b)))"
    )
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(endpoints.alias(src_alias, dst_alias), *other_cols)
