"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

1. Convert each text to a shingle set and a count vector, and deduplicate identical sets into one point.
2. Partition the points into blocks by prefix filtering, since a corpus-wide tree wouldn't fit in one task. Each set
   uses enough of its rarest shingles as blocking keys to guarantee that similar sets share a block.
3. Link near-duplicate clusters to a representative and remove them from their blocks. Split the rest into tiles.
4. In each tile, use an R-tree to bound overlaps by the sum of element-wise minima. This shuffles vectors, not texts.
5. Fetch the texts for the remaining candidate pairs and verify them. Each tile emits its local components rather
   than its pairs, and a connected components pass merges the results across tiles.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swarmlens.graph.connectivity import connected_components
from swarmlens.llm.batches import map_groups, measure_text, sanitize_text
from swarmlens.llm.corpus import (
    KeepColumns,
    among,
    document_key,
    join_lookup,
    materialize_with_size,
    exclude_documents,
)
from swarmlens.llm.jaccard_crowds import contract_oversized_blocks
from swarmlens.llm.jaccard_tiles import count_vector, screen_tile, verify_tile
from swarmlens.llm.shingles import (
    build_frequency_sketch,
    hash_shingles,
    get_sketch_indices,
)
from swarmlens.operators.joins import attach, prevent_broadcast
from swarmlens.workspace import materialize, write_scratch_table

_TILE_KEY_COLUMNS = ("block", "low", "high")
# Approximate maximum number of shingles in each of a tile's two chunks, unless a single set exceeds it.
_CHUNK_SHINGLES = 2**19
# Size class width, in multiples of the maximum log size ratio of similar sets, so that few sets need two classes.
_SIZE_CLASS_WIDTH = 6
# Maximum number of preceding blocks included with each point during screening. Verification uses all of them.
_RECENT_BLOCKS = 8


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    count_links: bool = False,
    chunk_size: int = 1024,
    crowd_size: int = 64,
    keep: KeepColumns = ("doc_id",),
) -> DataFrame:
    """Return ``<keep>, n_shingles, component_id, is_first`` for each full ``text``, plus ``n_links`` if ``count_links``.

    Two rows are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent``. ``component_id`` is the smallest ``doc_id`` in the connected component, and ``is_first`` flags one row
    with that id per component. There are no false negatives for any input; shingles are compared by 64-bit hashes.

    ``chunk_size`` and ``crowd_size`` only affect performance. A task holds two chunks of about ``chunk_size`` sets at a
    time. Exact duplicates need no comparisons, and a cluster of more than ``crowd_size`` near duplicates needs about
    one per member. Counting links, however, requires all ``n * n / 2`` comparisons, distributed across all tasks.

    A null or blank text has no shingles and no links. A text with too few words forms a single shingle. The threshold
    is inclusive. Repeated rows count as exact duplicates and ids need not be unique. Null ids are linked like any
    other but sort last. Empty input produces empty output, and other columns are ignored.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError("percent must be 1 to 100, and a shingle needs a word")
    profiles = write_scratch_table(
        _profile_documents(docs, shingle_words, percent, keep)
    )
    rows = _with_duplicate_counts(profiles.rows)
    unique_sets = rows.filter("node = original")
    entries = write_scratch_table(_build_block_entries(unique_sets, percent))

    def fetch_shingles(nodes: DataFrame) -> DataFrame:
        requested = unique_sets.select("node", "document").join(
            nodes.distinct(), "node"
        )
        return _with_shingles(requested, docs, shingle_words, "array<bigint>")

    contracted, cluster_edges = contract_oversized_blocks(
        entries.rows, fetch_shingles, percent, math.inf if count_links else crowd_size
    )
    points = write_scratch_table(
        unique_sets.select("node", "document", "copies", "vector").join(
            _build_block_lists(contracted, chunk_size), "node"
        )
    )

    screen_input = _assign_tiles(
        points.rows.select("*", F.inline(_explode_tiles())), _RECENT_BLOCKS, "vector"
    )
    candidates = map_groups(
        screen_input,
        _TILE_KEY_COLUMNS,
        partial(screen_tile, percent),
        "node bigint, place int, other int",
    )
    tiles = candidates.groupBy("node").agg(
        F.collect_list(F.struct("place", "other")).alias("tiles")
    )
    candidate_sets = _with_shingles(
        points.rows.drop("vector").join(tiles, "node"), docs, shingle_words
    )
    verify_input = _assign_tiles(
        candidate_sets.select("*", F.inline("tiles")), None, "shingles", "copies"
    )
    tile_results = map_groups(
        verify_input,
        _TILE_KEY_COLUMNS,
        partial(verify_tile, percent),
        "node bigint, root bigint, links bigint",
    )

    groups = materialize(
        _resolve_components(
            rows, materialize(tile_results.union(cluster_edges.selectExpr("*", "0L")))
        )
    )
    for table in (profiles, entries, points):
        table.discard()
    return groups.select(
        "row.*",
        "n_shingles",
        "component_id",
        "is_first",
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` in each :func:`near_duplicate_groups` group.

    Texts without words belong to no group and are all kept. Otherwise, identical rows are reduced to one.
    """
    groups = near_duplicate_groups(docs, keep=[document_key()], **kwargs)
    keep_flags = groups.groupBy("document").agg(
        F.bool_and("is_first").alias("all"), F.bool_or("is_first").alias("any")
    )
    duplicates = among(docs, keep_flags.filter("any AND NOT all")).select(
        document_key(), F.struct("*").alias("row")
    )
    return exclude_documents(docs, keep_flags.filter("NOT all")).union(
        duplicates.dropDuplicates(["document"]).select("row.*")
    )


def _profile_documents(
    docs: DataFrame, shingle_words: int, percent: int, keep: KeepColumns
) -> DataFrame:
    """Return ``node, document, row, n_shingles, fingerprint, vector, signatures, commonness``; ``node`` is a row id."""
    sketch = docs.sparkSession.sparkContext.broadcast(
        build_frequency_sketch(docs, shingle_words)
    )
    profile = measure_text(
        lambda: partial(_profile_batch, sketch.value, shingle_words, percent),
        "n_shingles bigint, fingerprint binary, vector binary, signatures array<bigint>, commonness float",
    )
    profiled = docs.select(
        document_key(), F.struct(*keep).alias("row"), profile.alias("profile")
    )
    return profiled.select(
        F.monotonically_increasing_id().alias("node"), "document", "row", "profile.*"
    )


def _profile_batch(
    sketch: np.ndarray, shingle_words: int, percent: int, texts: pa.Array
) -> dict[str, Sequence]:
    sets = hash_shingles(texts, shingle_words)
    prefixes = [_select_prefix_shingles(shingles, sketch, percent) for shingles in sets]
    return {
        "n_shingles": [len(shingles) for shingles in sets],
        "fingerprint": [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
        ],
        "vector": [count_vector(shingles).tobytes() for shingles in sets],
        "signatures": [
            _compute_blocking_keys(prefix, len(shingles), percent)
            for prefix, shingles in zip(prefixes, sets)
        ],
        "commonness": [
            sketch[get_sketch_indices(prefix)].sum() / max(len(prefix), 1)
            for prefix in prefixes
        ],
    }


def _select_prefix_shingles(
    shingles: np.ndarray, sketch: np.ndarray, percent: int
) -> np.ndarray:
    """Select a set's prefix: enough of its rarest shingles to overlap the prefix of any matching set.

    A match shares at least ``min_overlap`` shingles. Under any global ordering, the first shared one is therefore among
    the first ``size - min_overlap + 1`` of both sets. Ordering by the frequency sketch is only an optimization.
    """
    min_overlap = -(-percent * len(shingles) // 100)
    return shingles[
        np.argsort(sketch[get_sketch_indices(shingles)], kind="stable")[
            : len(shingles) - min_overlap + 1
        ]
    ]


def _compute_blocking_keys(prefix: np.ndarray, size: int, percent: int) -> np.ndarray:
    """Return a blocking key for each ``prefix`` shingle in each size class that a smaller match could fall into."""
    if not size:
        return prefix.view(np.int64)
    min_class, max_class = (
        int(math.log(n, 101 / percent) / _SIZE_CLASS_WIDTH)
        for n in (size - len(prefix) + 1, size)
    )
    return (
        np.arange(min_class, max_class + 1)[:, None] + prefix.view(np.int64)
    ).ravel()


def _with_duplicate_counts(profiles: DataFrame) -> DataFrame:
    """Add ``original``, the canonical node for each row's shingle set, and ``copies``, the row count for that set."""
    grouped = profiles.filter("n_shingles > 0").groupBy("fingerprint")
    duplicates = materialize_with_size(
        grouped.agg(
            F.min("node").alias("original"), F.count("*").alias("copies")
        ).filter("copies > 1")
    )
    rows = join_lookup(
        profiles, duplicates.rows, duplicates.metrics["bytes"], ["fingerprint"], "left"
    )
    return rows.withColumns(
        {
            "original": F.coalesce("original", "node"),
            "copies": F.coalesce("copies", F.lit(1)),
        }
    )


def _build_block_entries(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``node, block, n_shingles, commonness`` for each block that could be the first a set shares with a match.

    This is a positional filter: such a match has none of the set's rarer shingles, which bounds its size.
    """
    prefix_length = f"n_shingles - ({percent} * n_shingles + 99) DIV 100 + 1"
    entries = sets.selectExpr(
        "*", "posexplode(signatures) AS (place, block)"
    ).selectExpr(
        "node",
        "block",
        "int(n_shingles) AS n_shingles",
        "commonness",
        f"(n_shingles - place % ({prefix_length})) * {100 + percent} DIV {percent} - n_shingles AS largest_partner",
    )
    aggregates = map(
        F.expr,
        (
            "min(n_shingles) AS smallest",
            "max(largest_partner) AS largest",
            "count(*) AS size",
        ),
    )
    block_bounds = (
        entries.groupBy("block").agg(*aggregates).filter("size > 1").drop("size")
    )
    joined = attach(entries, prevent_broadcast(block_bounds), ["block"])
    return joined.filter(
        "largest_partner >= smallest AND n_shingles <= largest"
    ).select(entries.columns[:-1])


def _build_block_lists(entries: DataFrame, chunk_size: int) -> DataFrame:
    """Return ``node, blocks``, listing the non-singleton blocks of each set.

    Each item holds the set's ``chunk`` and the number of chunks to compare it with (``meets``). Blocks with identical
    members are deduplicated. All sets list their blocks in the same order, largest first, and a pair is assigned to its
    first shared block. ``in_crowd`` members go in the last chunks and are only compared with the remaining members.
    """
    block_stats = {
        "size": "count(*)",
        "crowd": "count_if(in_crowd)",
        "longest": "max(n_shingles)",
        "first": "min(node)",
        "all": "bit_xor(xxhash64(node, in_crowd))",
    }
    capacity = f"least({chunk_size}, ceil({_CHUNK_SHINGLES} / longest))"
    blocks = (
        entries.groupBy("block")
        .agg(*(F.expr(expr).alias(name) for name, expr in block_stats.items()))
        .filter("size > 1")
        .groupBy(*block_stats)
        .agg(F.min("block").alias("block"))
        .selectExpr(
            "block",
            "size",
            f"ceil((size - crowd) / {capacity}) AS open",
            f"ceil(crowd / {capacity}) AS crowded",
        )
    )
    chunk_expr = "int(if(in_crowd, open + pmod(xxhash64(node), crowded), pmod(xxhash64(node), open))) AS chunk"
    block_struct = f"struct(-size, block, {chunk_expr}, int(if(in_crowd, open, open + crowded)) AS meets)"
    joined = attach(entries, blocks, ["block"])
    return joined.groupBy("node").agg(
        F.expr(f"sort_array(collect_list({block_struct})) AS blocks")
    )


def _explode_tiles() -> Column:
    """Build a point's array of ``place, other``: each block index, paired with each chunk to compare against."""
    block_tiles = "transform(sequence(0, block.meets - 1), other -> named_struct('place', place, 'other', other))"
    return F.expr(f"flatten(transform(blocks, (block, place) -> {block_tiles}))")


def _assign_tiles(
    tile_entries: DataFrame, lookback: int | None, *carry: str
) -> DataFrame:
    """Key each ``node, blocks, place, other`` row by tile, with up to ``lookback`` preceding blocks (all if None)."""
    n_earlier = "place" if lookback is None else f"least(place, {lookback})"
    return tile_entries.withColumn("chunk", F.expr("blocks[place].chunk")).selectExpr(
        "blocks[place].block AS block",
        "least(chunk, other) AS low",
        "greatest(chunk, other) AS high",
        f"slice(blocks, place - {n_earlier} + 1, {n_earlier}).block AS earlier",
        "chunk",
        "node",
        "place",
        "other",
        *carry,
    )


def _with_shingles(
    nodes: DataFrame, docs: DataFrame, shingle_words: int, kind: str = "binary"
) -> DataFrame:
    """Replace the ``document`` column of ``nodes`` with its ``shingles``, as packed binary or an array."""
    nodes = materialize(nodes)
    texts = among(docs.select("doc_id", "text"), nodes).select(
        document_key(), sanitize_text()
    )
    shingles = measure_text(
        lambda: partial(_compute_shingles, shingle_words, kind), f"shingles {kind}"
    )["shingles"]
    joined = texts.dropDuplicates(["document"]).join(nodes, "document")
    return joined.withColumn("shingles", shingles).drop("document", "text")


def _compute_shingles(
    shingle_words: int, kind: str, texts: pa.Array
) -> dict[str, Sequence]:
    sets = hash_shingles(texts, shingle_words)
    return {
        "shingles": [
            shingles.tobytes() if kind == "binary" else shingles.view(np.int64)
            for shingles in sets
        ]
    }


def _resolve_components(rows: DataFrame, reports: DataFrame) -> DataFrame:
    """Merge per-tile results into global components and return ``row, n_shingles, component_id, n_links, is_first``."""
    components = connected_components(reports.selectExpr("root AS src", "node AS dst"))
    link_counts = reports.groupBy(F.col("node").alias("id")).agg(
        F.sum("links").alias("links")
    )
    linked_nodes = components.join(link_counts, "id").selectExpr(
        "id AS original", "component", "links"
    )
    assignments = materialize(
        attach(rows, linked_nodes, ["original"], "left").selectExpr(
            "row",
            "n_shingles",
            "coalesce(component, original) AS component",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "copies > 1 OR links IS NOT NULL AS is_grouped",
            "named_struct('unnamed', document.doc_id IS NULL, 'doc_id', document.doc_id, 'node', node) AS rank",
        )
    )
    min_ranks = (
        assignments.filter("is_grouped")
        .groupBy("component")
        .agg(F.min("rank").alias("first"))
    )
    return attach(assignments, min_ranks, ["component"], "left").selectExpr(
        "row",
        "n_shingles",
        "coalesce(first, rank).doc_id AS component_id",
        "n_links",
        "coalesce(first, rank).node = rank.node AS is_first",
    )
