"""Token counting and topic modelling for documents without token counts or topic labels.

Each text is represented as a TF-IDF vector of hashed words and assigned to the nearest topic centroid. Centroids are
fitted by spherical k-means on a truncated SVD projection of a sample, where sparse texts are easier to compare.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swarmlens.functions.sampling import uniform
from swarmlens.llm.batches import (
    measure_text,
    release_memory,
    find_run_starts,
    mix_bits,
    count_pairs,
)
from swarmlens.llm.corpus import sample_by_bytes
from swarmlens.llm.text_tokens import Tokenizer
from swarmlens.llm.vocabularies import Vocabulary

_BUCKETS = 2**16
_TERM = np.dtype([("bucket", "<u2"), ("weight", "<f2")])
_CHARACTER_BITS = 21
_POWER_ITERATIONS = 4
_K_MEANS_RESTARTS = 8


def extract_term_features(vocabulary: Vocabulary) -> Column:
    """Return a struct ``n_tokens, terms`` with the exact token count and packed term frequencies of the full ``text``."""
    return measure_text(
        lambda: partial(
            _compute_term_features,
            Tokenizer([vocabulary.encoder().encode, _hash_words]),
        ),
        "n_tokens bigint, terms binary",
    )


@dataclass(frozen=True)
class TopicModel:
    """The IDF of each hash bucket (``rarities``) and the unit-length centroids (``centres``), largest topic first."""

    rarities: np.ndarray
    centres: np.ndarray

    def topic(self) -> Column:
        """Return the nearest topic for the ``terms`` column, or null for text without words. Ties go to the first topic."""

        def assign_topics(terms: pa.Array) -> pa.Array:
            vectors = _TfidfMatrix.of(terms.to_pylist(), self.rarities)
            names = [
                f"topic{topic_id}"
                for topic_id in vectors.times(self.centres).argmax(axis=1)
            ]
            return pa.array(
                names,
                pa.string(),
                mask=np.bincount(vectors.owners, minlength=len(terms)) == 0,
            )

        return F.arrow_udf(assign_topics, "string")("terms")


def fit_topics(
    df: DataFrame, n_topics: int = 16, sample_bytes: int = 4 * 2**20
) -> TopicModel:
    """Fit up to ``n_topics`` topics on the ``terms`` column.

    Document frequencies are counted over all rows. Centroids are fitted on a sample of distinct ``terms`` values
    limited to ``sample_bytes``. Each distinct word in a text takes four bytes.
    """
    counts = df.select("terms").mapInArrow(
        _count_document_frequencies, "bucket bigint, texts bigint"
    )
    totals = counts.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    doc_frequencies = np.bincount(
        totals["bucket"].to_numpy(), totals["texts"].to_numpy(), _BUCKETS
    )
    idf = np.log((df.count() + 2) / (doc_frequencies + 1)).astype(np.float32)

    sample = sample_by_bytes(
        df.select("terms"), uniform("terms"), F.length("terms"), sample_bytes
    )
    centroids = _fit_centroids(
        _TfidfMatrix.of([row.terms for row in sample if row.terms], idf), n_topics
    )
    release_memory()
    return TopicModel(idf, centroids.astype(np.float32))


@dataclass(frozen=True)
class _TfidfMatrix:
    """A sparse COO matrix of L2-normalized TF-IDF rows. ``owners`` and ``buckets`` are the row and column indices."""

    owners: np.ndarray
    buckets: np.ndarray
    values: np.ndarray
    count: int

    @staticmethod
    def of(packed: Sequence[bytes], idf: np.ndarray) -> _TfidfMatrix:
        terms = np.frombuffer(b"".join(packed), _TERM)
        doc_indices = np.repeat(
            np.arange(len(packed)), np.fromiter(map(len, packed), int) // _TERM.itemsize
        )
        values = terms["weight"] * idf[terms["bucket"]]
        norms = np.sqrt(np.bincount(doc_indices, values**2))
        return _TfidfMatrix(
            doc_indices,
            terms["bucket"].astype(np.intp),
            values / norms[doc_indices],
            len(packed),
        )

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with each of ``vectors``."""
        products = [
            np.bincount(self.owners, self.values * vector[self.buckets], self.count)
            for vector in vectors
        ]
        return np.stack(products, axis=1)

    def blends(self, weights: np.ndarray) -> np.ndarray:
        """Return a weighted sum of the rows for each column of ``weights``."""
        return np.stack(
            [
                np.bincount(self.buckets, self.values * col[self.owners], _BUCKETS)
                for col in weights.T
            ]
        )


def _hash_words(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash each lowercased run of letters to a bucket. Return the buckets and the word count of each pre-token."""
    lowered = list(map(str.lower, pieces))
    codes = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    letter_indices = np.flatnonzero(np.strings.isalpha(codes.view("U1")))
    starts = find_run_starts(letter_indices - np.arange(len(letter_indices)))
    offsets = letter_indices - np.repeat(
        letter_indices[starts], np.diff(starts, append=len(letter_indices))
    )
    hashes = np.add.reduceat(
        mix_bits(
            mix_bits(
                (offsets << _CHARACTER_BITS | codes[letter_indices]).view(np.uint64)
            )
        ),
        starts,
    )
    cumulative_counts = np.searchsorted(
        letter_indices[starts], np.cumsum(np.fromiter(map(len, lowered), int))
    )
    return (hashes % _BUCKETS).astype(np.int32), np.diff(cumulative_counts, prepend=0)


def _compute_term_features(
    tokenizer: Tokenizer, texts: pa.Array
) -> dict[str, Sequence]:
    encodings = tokenizer.encode(texts)
    n_tokens = np.bincount(next(encodings)[0], minlength=len(texts))
    doc_indices, buckets, term_counts = count_pairs(*next(encodings))
    terms = np.rec.fromarrays(
        [buckets, 1 + np.log(term_counts, dtype=np.float32)], dtype=_TERM
    ).tobytes()
    offsets = _TERM.itemsize * np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    return {
        "n_tokens": n_tokens,
        "terms": [terms[start:stop] for start, stop in pairwise(offsets.tolist())],
    }


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_BUCKETS, np.int64)
    for batch in batches:
        counts += np.bincount(
            np.frombuffer(b"".join(batch["terms"].to_pylist()), _TERM)["bucket"],
            minlength=_BUCKETS,
        )
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "texts": counts[counts > 0]}
    )


def _fit_centroids(sample: _TfidfMatrix, n_topics: int) -> np.ndarray:
    if not sample.count:
        return np.zeros((1, _BUCKETS))
    rng = np.random.default_rng(0)
    n_topics = min(n_topics, sample.count)
    points = rng.standard_normal((sample.count, n_topics + _POWER_ITERATIONS))
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(points).Q
        points = sample.times(sample.blends(basis))
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ points)
    points = _normalize_rows(
        points
        @ eigenvectors[:, -n_topics:]
        / np.sqrt(np.maximum(eigenvalues[-n_topics:], 1e-9))
    )

    _, labels = max(
        (_fit_k_means(points, n_topics, rng) for _ in range(_K_MEANS_RESTARTS)),
        key=lambda result: result[0],
    )
    cluster_ids, sizes = np.unique(labels, return_counts=True)
    return _normalize_rows(
        sample.blends(labels[:, None] == cluster_ids[np.argsort(-sizes, kind="stable")])
    )


def _fit_k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run spherical k-means to convergence from k-means++ seeds. Return the total cosine similarity and the labels."""
    centroids = points[rng.integers(len(points), size=1)]
    for _ in range(n_clusters - 1):
        distances = np.maximum(1 - (points @ centroids.T).max(axis=1), 1e-12)
        centroids = np.vstack(
            [centroids, points[rng.choice(len(points), p=distances / distances.sum())]]
        )
    best_score = -np.inf
    while (
        score := (similarities := points @ centroids.T).max(axis=1).sum()
    ) > best_score:
        best_score = score
        labels = similarities.argmax(axis=1)
        centroids = _normalize_rows((labels == np.arange(n_clusters)[:, None]) @ points)
    return best_score, labels


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
