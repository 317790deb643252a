"""Per-tile candidate filtering and verification for the Jaccard join. Each tile holds a bounded number of sets."""

from collections.abc import Iterator, Sequence

import numpy as np

from swarmlens.llm.count_tree import CountTree

_MIN_GROUPS = 32
_MAX_GROUPS = 4096
_SHINGLES_PER_GROUP = 6
_WORDS_PER_BATCH = 2**18


def count_vector(shingles: np.ndarray) -> np.ndarray:
    """Count shingles per hash bucket. Larger sets get more buckets, since saturated buckets discriminate poorly."""
    n_buckets = min(
        max(2 ** (len(shingles) // _SHINGLES_PER_GROUP).bit_length(), _MIN_GROUPS),
        _MAX_GROUPS,
    )
    return np.bincount(
        shingles.view(np.int64) & (n_buckets - 1), minlength=n_buckets
    ).astype(np.uint16)


def screen_tile(percent: int, rows: Iterator[dict]) -> Iterator[tuple]:
    """Yield ``node, place, other`` for each member of a candidate pair that passes the count vector filter."""
    members = list(rows)
    pairs = _find_candidate_pairs(
        members,
        [np.frombuffer(member["vector"], np.uint16) for member in members],
        percent,
    )
    for index in np.flatnonzero(np.bincount(np.concatenate(pairs))):
        yield members[index]["node"], members[index]["place"], members[index]["other"]


def verify_tile(percent: int, rows: Iterator[dict]) -> Iterator[tuple]:
    """Verify candidate pairs and yield ``node, root, links`` for each linked member.

    ``root`` is the smallest node in the member's component within this tile, and ``links`` is its link count.
    Individual edges aren't emitted, so the output has at most one row per member.
    """
    members = sorted(rows, key=lambda member: member["node"])
    sets = [np.frombuffer(member["shingles"], np.uint64) for member in members]
    left, right = _find_candidate_pairs(
        members, [count_vector(shingles) for shingles in sets], percent
    )
    sizes = np.array([len(shingles) for shingles in sets])
    overlaps = _compute_intersection_sizes(sets, left, right)
    is_match = 100 * overlaps >= percent * (sizes[left] + sizes[right] - overlaps)
    src = np.append(left[is_match], right[is_match])
    dst = np.append(right[is_match], left[is_match])
    link_counts = np.bincount(
        src, np.array([member["copies"] for member in members])[dst]
    )
    roots = _find_component_roots(len(members), src, dst)
    for index in np.flatnonzero(link_counts):
        yield members[index]["node"], members[roots[index]]["node"], int(
            link_counts[index]
        )


def _find_candidate_pairs(
    members: Sequence[dict], vectors: Sequence[np.ndarray], percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs in this tile that pass the R-tree filter and don't share an ``earlier`` block."""
    chunks = np.array([member["chunk"] for member in members])
    low, high = members[0]["low"], members[0]["high"]
    probe_side = np.flatnonzero(chunks == low)
    build_side = np.flatnonzero(chunks == high)
    # Vector lengths are powers of two, so longer vectors can be reduced to the shortest length by summing buckets.
    n_buckets = min(map(len, vectors))
    points = np.array([vector.reshape(-1, n_buckets).sum(axis=0) for vector in vectors])
    points = points.astype(np.min_scalar_type(points.max()))
    left, right = CountTree(points[build_side]).search(points[probe_side], percent)
    left, right = probe_side[left], build_side[right]
    if low == high:
        left, right = left[left < right], right[left < right]
    is_new = (
        _compute_intersection_sizes(
            [member["earlier"] for member in members], left, right
        )
        == 0
    )
    return left[is_new], right[is_new]


def _compute_intersection_sizes(
    sets: Sequence[Sequence[int]], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each pair of sets, using bitmaps of the items that occur more than once."""
    overlaps = np.zeros(len(left), np.int64)
    non_empty = [items for items in sets if len(items)]
    if not len(left) or not non_empty:
        return overlaps
    _, ids, counts = np.unique(
        np.concatenate(non_empty), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[ids]
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))[is_shared]
    bits = np.cumsum(counts > 1)[ids[is_shared]]
    bitmaps = np.zeros((len(sets), bits.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        bitmaps.ravel(),
        set_ids * bitmaps.shape[1] + bits // 64,
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )
    batch_size = max(_WORDS_PER_BATCH // bitmaps.shape[1], 1)
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        overlaps[batch] = np.bitwise_count(
            bitmaps[left[batch]] & bitmaps[right[batch]]
        ).sum(axis=1)
    return overlaps


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        roots = roots[roots]
    return roots
