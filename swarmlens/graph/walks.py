"""Random walks on a graph partitioned into vertex blocks that exchange only packed numeric arrays.

Each edge is assigned to the block of its lower-degree endpoint, so a hub's edges are spread across all blocks. A
block's edges to the same partner block form a *tile*. In each superstep, a tile sends the partner the total flow to
each remote endpoint and receives those endpoints' scores. Both blocks know the endpoint order, so messages need no
vertex ids, and a superstep sends at most two values per edge and two per vertex, regardless of the block count.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swarmlens.graph.messaging import Graph, aggregate_messages, iterate_until_converged
from swarmlens.operators.joins import join_vertex_attributes, prevent_broadcast
from swarmlens.workspace import (
    materialize,
    write_scratch_table,
    estimate_partition_count,
)

# Maps a block's (inflows, current scores, previous scores) to (new scores, whether they changed).
Update = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, bool]]

# Each task processes one block at a time and needs roughly 200 bytes per edge.
_EDGES_PER_BLOCK = 2**19

# Sentinel tile ids for the two state messages that a block sends to itself.
_PREVIOUS, _SCORE = -2, -1


def walk_until_converged(graph: Graph, start: float, update_fn: Update) -> DataFrame:
    """Initialize all scores to ``start`` and return ``id, score`` once ``update_fn`` reports no change in any block.

    A vertex's inflow is the total it receives when every vertex distributes its score in proportion to edge weight.
    """
    vertex_slots = materialize(_assign_block_slots(graph))
    tiles = write_scratch_table(_build_tiles(graph, vertex_slots))
    initial_messages = aggregate_messages(
        vertex_slots, "block", size="int(count(*))"
    ).select(
        "block",
        F.explode(F.lit([_PREVIOUS, _SCORE])).alias("tile"),
        F.array_repeat(F.lit(float(start)), "size").alias("numbers"),
    )
    final_messages = iterate_until_converged(
        initial_messages,
        lambda messages: _run_superstep(
            tiles.in_session(vertex_slots.sparkSession).rows, messages, update_fn
        ),
    )
    tiles.discard()
    scores = final_messages.filter(F.col("tile") == _SCORE).selectExpr(
        "block", "posexplode(numbers) AS (slot, score)"
    )
    return scores.join(prevent_broadcast(vertex_slots), ["block", "slot"]).select(
        "id", "score"
    )


def _assign_block_slots(graph: Graph) -> DataFrame:
    """Assign each vertex a ``block`` by hash, and a ``slot`` that indexes into that block's arrays."""
    num_blocks = max(
        estimate_partition_count(graph.edges),
        math.ceil(graph.edges.count() / _EDGES_PER_BLOCK),
    )
    block_vertices = graph.vertices.withColumn(
        "block", F.expr(f"int(pmod(xxhash64(id), {num_blocks}))")
    )
    return block_vertices.withColumn(
        "slot", F.row_number().over(Window.partitionBy("block").orderBy("id")) - 1
    )


def _build_tiles(graph: Graph, vertex_slots: DataFrame) -> DataFrame:
    """Build one row per tile and one for its mirror in the partner block. Their ids differ in the lowest bit.

    Each entry maps a ``slot`` in the block to a ``position`` in a message of ``width`` values. ``onward`` scales the
    slot's outgoing score, and ``back`` scales the incoming value. A mirror has one entry per remote endpoint with
    both factors set to 1, so it sends scores and receives sums unscaled.
    """

    def pack_tile(edges: pa.Table) -> pa.Table:
        block = edges["block"][0].as_py()
        partner = edges["partner"][0].as_py()
        remote_slots, positions = np.unique(
            edges["far_slot"].to_numpy(), return_inverse=True
        )
        tile_id = (block << 32) + 2 * partner
        width = len(remote_slots)
        return pa.table(
            {
                "block": np.int32([block, partner]),
                "partner": np.int32([partner, block]),
                "tile": [tile_id, tile_id ^ 1],
                "width": [width, width],
                "slot": [edges["slot"].to_numpy(), remote_slots],
                "position": [
                    positions.astype(np.int32),
                    np.arange(width, dtype=np.int32),
                ],
                "onward": [edges["onward"].to_numpy(), np.ones(width)],
                "back": [edges["back"].to_numpy(), np.ones(width)],
            }
        )

    endpoints = prevent_broadcast(
        vertex_slots.selectExpr("id", "struct(degree, slot, block, strength) AS end")
    )
    oriented_edges = join_vertex_attributes(graph.edges, endpoints, "id").selectExpr(
        "weight", "least(src_end, dst_end) AS near", "greatest(src_end, dst_end) AS far"
    )
    transition_probs = oriented_edges.selectExpr(
        "near.block AS block",
        "far.block AS partner",
        "near.slot AS slot",
        "far.slot AS far_slot",
        "weight / near.strength AS onward",
        "weight / far.strength AS back",
    )
    schema = (
        "block int, partner int, tile bigint, width bigint, "
        "slot array<int>, position array<int>, onward array<double>, back array<double>"
    )
    return transition_probs.groupBy("block", "partner").applyInArrow(pack_tile, schema)


def _run_superstep(
    tiles: DataFrame, messages: DataFrame, update_fn: Update
) -> DataFrame:
    """Process each block's incoming ``messages`` and return the outgoing ones as ``block, tile, numbers, changed``."""

    def update_block(block_tiles: pa.Table, inbox: pa.Table) -> pa.Table:
        block_tiles, inbox = block_tiles.sort_by("tile"), inbox.sort_by("tile")
        slot, position, out_factor, in_factor = (
            pc.list_flatten(block_tiles[name]).to_numpy()
            for name in ("slot", "position", "onward", "back")
        )
        offsets = np.cumsum([0, *block_tiles["width"].to_numpy()])
        position = position + np.repeat(
            offsets[:-1], pc.list_value_length(block_tiles["position"]).to_numpy()
        )
        block = inbox["block"][0].as_py()
        block_size = len(inbox["numbers"][0])
        prev_scores, scores, incoming = np.split(
            pc.list_flatten(inbox["numbers"]).to_numpy(), [block_size, 2 * block_size]
        )
        # The first superstep has no incoming tile messages, so the block sends without updating its scores.
        has_changed = True
        if len(incoming) == offsets[-1]:
            inflow = np.bincount(slot, incoming[position] * in_factor, block_size)
            prev_scores, (scores, has_changed) = scores, update_fn(
                inflow, scores, prev_scores
            )
        outgoing = np.concatenate(
            [
                prev_scores,
                scores,
                np.bincount(position, scores[slot] * out_factor, offsets[-1]),
            ]
        )
        return pa.table(
            {
                "block": np.int32([block, block, *block_tiles["partner"].to_numpy()]),
                "tile": np.int64(
                    [_PREVIOUS, _SCORE, *(block_tiles["tile"].to_numpy() ^ 1)]
                ),
                "numbers": pa.ListArray.from_arrays(
                    np.int32([0, block_size, *(2 * block_size + offsets)]), outgoing
                ),
                "changed": np.full(2 + len(block_tiles), has_changed),
            }
        )

    schema = "block int, tile bigint, numbers array<double>, changed boolean"
    return (
        tiles.groupBy("block")
        .cogroup(messages.groupBy("block"))
        .applyInArrow(update_block, schema)
    )
