"""Hash word shingles and build a sketch of their frequencies in a corpus."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from swarmlens.llm.batches import (
    TokenizedTexts,
    map_groups,
    find_run_starts,
    mix_bits,
    iter_text_slices,
    sanitize_text,
)

_SKETCH_BITS = 22
_STRIPES = 64


def hash_shingles(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``size``-word shingles, after ASCII lowercasing.

    A text with fewer than ``size`` words produces a single shingle, and a text with no words produces none.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    # Zero-pad between texts so that a short text's only shingle does not extend into the next text.
    padded = np.zeros(len(words.ids) + (len(texts) + 1) * size, np.uint64)
    padded[np.arange(len(words.ids)) + size * words.owners] = words.hashes
    hashes = np.zeros(len(padded) - size, np.uint64)
    for offset in range(size):
        hashes = mix_bits(hashes + padded[offset : offset + len(hashes)])

    shingle_sets = []
    for start, stop in pairwise([0, *np.cumsum(words.counts + size).tolist()]):
        n_words = stop - start - size
        shingles = np.sort(
            hashes[start : start + max(n_words - size + 1, min(n_words, 1))]
        )
        shingle_sets.append(shingles[find_run_starts(shingles)])
    return shingle_sets


def get_sketch_indices(shingles: np.ndarray) -> np.ndarray:
    """Return each shingle's bucket index in the frequency sketch."""
    return (shingles >> np.uint64(64 - _SKETCH_BITS)).view(np.int64)


def build_frequency_sketch(docs: DataFrame, size: int) -> np.ndarray:
    """Count the shingles of all texts in a fixed number of buckets. The sketch is at most 32 MB for any corpus."""
    schema = "stripe int, counts binary"
    partial_sketches = docs.select(sanitize_text()).mapInArrow(
        partial(_count, size), schema
    )
    sketch = np.zeros((_STRIPES, 2**_SKETCH_BITS // _STRIPES), np.int64)
    for stripe, counts in map_groups(
        partial_sketches, ["stripe"], _sum_stripe_counts, schema
    ).collect():
        sketch[stripe] = _decompress_counts(counts)
    return sketch.ravel().astype(np.min_scalar_type(sketch.max()))


def _count(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sketch = np.zeros(2**_SKETCH_BITS, np.uint32)
    for batch in batches:
        for texts in iter_text_slices(batch["text"]):
            np.add.at(
                sketch,
                get_sketch_indices(np.concatenate(hash_shingles(texts, size))),
                np.uint32(1),
            )
    if sketch.any():
        stripes = [_compress_counts(stripe) for stripe in sketch.reshape(_STRIPES, -1)]
        yield pa.record_batch(
            {"stripe": pa.array(range(_STRIPES), pa.int32()), "counts": stripes}
        )


def _sum_stripe_counts(rows: Iterator[dict]) -> Iterator[tuple]:
    first = next(rows)
    yield first["stripe"], _compress_counts(
        sum(
            (_decompress_counts(row["counts"]) for row in rows),
            _decompress_counts(first["counts"]),
        )
    )


def _compress_counts(counts: np.ndarray) -> bytes:
    return zstandard.compress(
        counts.astype(np.min_scalar_type(counts.max())).tobytes(), 1
    )


def _decompress_counts(compressed: bytes) -> np.ndarray:
    raw = zstandard.decompress(compressed)
    return np.frombuffer(raw, f"u{len(raw) * _STRIPES // 2**_SKETCH_BITS}").astype(
        np.int64
    )
