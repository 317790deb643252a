"""An R-tree over count vectors, for generating candidates in set similarity search.

Set elements are hashed into buckets and counted. Within a bucket, the intersection of two sets is at most the smaller
count and their union is at least the larger. The summed element-wise minima of two vectors are therefore an upper
bound on the intersection size, and the summed maxima a lower bound on the union size. A bounding box's corners extend
these bounds to every vector it contains. Based on Zhang et al., "An Efficient Framework for Exact Set Similarity
Search Using Tree Structure Indexes".
"""

import numpy as np

FANOUT = 8
_COORDINATES_PER_BATCH = 2**19


class CountTree:
    """A packed R-tree. Node ``i`` is the bounding box of its children, which start at ``FANOUT * i`` one level down."""

    def __init__(self, points: np.ndarray):
        self._order = _packing_order(points, np.arange(len(points)))
        lower = upper = points[self._order]
        self._levels = [(lower, upper)]
        while len(lower) > FANOUT:
            starts = np.arange(0, len(lower), FANOUT)
            lower = np.minimum.reduceat(lower, starts)
            upper = np.maximum.reduceat(upper, starts)
            self._levels.insert(0, (lower, upper))

    def search(
        self, queries: np.ndarray, threshold_percent: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and point indices of pairs whose Jaccard similarity could reach ``threshold_percent``."""
        query_ids = np.arange(len(queries))
        node_ids = np.zeros(len(queries), int)
        batch_size = max(_COORDINATES_PER_BATCH // queries.shape[1], 1)
        for lower, upper in self._levels:
            query_ids = query_ids.repeat(FANOUT)
            node_ids = (FANOUT * node_ids[:, None] + np.arange(FANOUT)).ravel()
            query_ids = query_ids[node_ids < len(lower)]
            node_ids = node_ids[node_ids < len(lower)]
            is_candidate = np.zeros(len(node_ids), bool)
            for start in range(0, len(node_ids), batch_size):
                vectors = queries[query_ids[start : start + batch_size]]
                box_ids = node_ids[start : start + batch_size]
                max_intersection = np.minimum(vectors, upper[box_ids]).sum(
                    axis=1, dtype=np.int64
                )
                min_union = np.maximum(vectors, lower[box_ids]).sum(
                    axis=1, dtype=np.int64
                )
                is_candidate[start : start + batch_size] = (
                    100 * max_intersection >= threshold_percent * min_union
                )
            query_ids = query_ids[is_candidate]
            node_ids = node_ids[is_candidate]
        return query_ids, self._order[node_ids]


def _packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order ``indices`` by recursive bisection on the highest-variance dimension, splitting at subtree boundaries."""
    if len(indices) <= FANOUT:
        return indices
    split_dim = points[indices].var(axis=0, dtype=np.float32).argmax()
    indices = indices[np.argsort(points[indices, split_dim], kind="stable")]
    left_size = 2 ** ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [
            _packing_order(points, indices[:left_size]),
            _packing_order(points, indices[left_size:]),
        ]
    )
