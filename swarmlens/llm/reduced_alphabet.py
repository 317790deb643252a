"""Encode words and their one-edit neighbours as 64-bit hashes over a reduced alphabet.

Mapping letters to a few symbols never increases the edit distance between two words, and limits a word of ``n``
letters to about ``2 * n * symbols`` neighbours, regardless of the original alphabet size. See the survey by Boytsov,
"Indexing Methods for Approximate Dictionary Searching". The hash is a polynomial in the symbols, so each neighbour's
hash is derived from the word's in constant time, and the cost stays linear even for very long words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swarmlens.llm.batches import mix_bits

_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE_BASE = np.uint64(pow(int(_BASE), -1, 2**64))


@dataclass(frozen=True)
class ReducedWords:
    """Polynomial hash state for a batch of words, with one slot per letter and an empty slot after each word.

    For each slot, ``owners`` holds the word index, ``powers`` the power of the base at that position, ``terms`` the
    symbol's contribution to the hash, and ``before`` the exclusive prefix sum of the word's terms.
    """

    n_symbols: int
    owners: np.ndarray
    powers: np.ndarray
    terms: np.ndarray
    before: np.ndarray
    totals: np.ndarray

    @staticmethod
    def of(words: pa.Array, n_symbols: int) -> ReducedWords:
        """Reduce each code point modulo ``n_symbols``, which distributes the letters of any one script evenly."""
        slot_counts = pc.utf8_length(words).to_numpy().astype(np.int64) + 1
        word_ends = np.cumsum(slot_counts) - 1
        code_points = np.frombuffer(
            "".join(f"{word} " for word in words.to_pylist()).encode("utf-32-le"),
            np.uint32,
        )
        symbols = (code_points % n_symbols + 1).astype(np.uint64)
        symbols[word_ends] = 0
        word_indices = np.repeat(np.arange(len(words)), slot_counts)
        word_starts = (word_ends + 1 - slot_counts)[word_indices]
        powers = np.cumprod(np.full(slot_counts.max(initial=0), _BASE))[
            np.arange(len(word_indices)) - word_starts
        ]
        terms = symbols * powers
        prefix_sums = np.cumsum(terms) - terms
        word_prefix_sums = prefix_sums - prefix_sums[word_starts]
        return ReducedWords(
            n_symbols,
            word_indices,
            powers,
            terms,
            word_prefix_sums,
            word_prefix_sums[word_ends],
        )

    @property
    def codes(self) -> np.ndarray:
        return mix_bits(self.totals)

    def neighbours(self) -> Iterator[np.ndarray]:
        """For each edit operation, yield the resulting hash at every slot. An edit may leave the word unchanged."""
        word_totals = self.totals[self.owners]
        suffix_sums = word_totals - self.before
        yield mix_bits(self.before + (suffix_sums - self.terms) * _INVERSE_BASE)
        for partial_hashes in (
            word_totals - self.terms,
            self.before + suffix_sums * _BASE,
        ):
            for symbol in range(1, self.n_symbols + 1):
                yield mix_bits(partial_hashes + np.uint64(symbol) * self.powers)
