"""Recompression of word sequences, following Jeż, and anchor selection for sliding windows of words.

Each round has two steps. Run compression replaces each run of a symbol with a new symbol. Pair compression partitions
the symbols into left and right classes and merges each left symbol that is followed by a right one. A symbol's class
and name are both hashes of the content it replaces, so all tasks agree on them without a shared dictionary.

Every decision depends only on an adjacent symbol, so identical passages compress identically except near their
boundaries. Each symbol tracks its context, the span of words it depends on, and is produced wherever that span occurs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from swarmlens.llm.batches import find_run_starts, mix_bits

_LENGTH_BITS = 4
# Pair compression leaves three quarters of the symbols on average.
_GROWTH_PER_ROUND = 4 / 3
# A context is about three times as long as its symbol, and should fit in several consecutive windows.
_ANCHORS_PER_WINDOW = 5


class Symbols(NamedTuple):
    """Parallel arrays of symbols. Each covers the words in ``[starts, stops)`` and depends on ``[lows, highs)``."""

    names: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def at(self, indices: np.ndarray) -> Symbols:
        return Symbols(*(column[indices] for column in self))


def recompress(word_hashes: np.ndarray, n_rounds: int) -> Iterator[Symbols]:
    """Yield the initial symbols, one per word, followed by the new symbols created by each compression step."""
    starts = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, starts, starts + 1, starts, starts + 1)
    yield symbols
    for round_number in range(n_rounds if len(word_hashes) else 0):
        symbols, new_symbols = _compress_runs(symbols, word_hashes)
        yield new_symbols
        symbols, new_symbols = _compress_pairs(symbols, round_number)
        yield new_symbols


def window_anchors(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return an anchor for the window starting at each position, identifying a symbol whose context lies within it.

    Identical windows get identical anchors regardless of position. Longer symbols are preferred because they rarely
    repeat by chance. Ties go to the largest hash, so adjacent windows usually share an anchor.
    """
    target_length = min(max(window_size // _ANCHORS_PER_WINDOW, 1), 2**_LENGTH_BITS - 1)
    # Sparse table: row k holds the best score that applies to all 2 ** k consecutive windows from each position.
    best_scores = np.zeros((window_size.bit_length(), len(word_hashes)), np.uint64)
    for symbols in recompress(
        word_hashes, math.ceil(math.log(target_length, _GROWTH_PER_ROUND)) + 1
    ):
        names, starts, stops, lows, highs = symbols.at(
            np.flatnonzero(
                (symbols.highs - symbols.lows <= window_size) & (symbols.lows >= 0)
            )
        )
        lengths = np.minimum(stops - starts, target_length).astype(np.uint64)
        scores = lengths << np.uint64(64 - _LENGTH_BITS) | names >> np.uint64(
            _LENGTH_BITS
        )
        first_windows = np.maximum(highs - window_size, 0)
        levels = np.frexp(lows + 1 - first_windows)[1].astype(np.int64) - 1
        for positions in (first_windows, lows + 1 - (1 << levels)):
            np.maximum.at(
                best_scores.ravel(), levels * len(word_hashes) + positions, scores
            )
    for level in range(len(best_scores) - 1, 0, -1):
        half_span = 2 ** (level - 1)
        np.maximum(
            best_scores[level - 1], best_scores[level], out=best_scores[level - 1]
        )
        np.maximum(
            best_scores[level - 1, half_span:],
            best_scores[level, :-half_span],
            out=best_scores[level - 1, half_span:],
        )
    return best_scores[0]


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, Symbols]:
    """Merge runs of identical symbols. Returns the compressed sequence and the newly created symbols.

    One word on each side usually proves that a neighbor differs. Otherwise, the neighbor's context is included too.
    """
    names, starts, stops, lows, highs = symbols
    extended_lows = np.minimum(lows, starts - 1)
    extended_highs = np.maximum(highs, stops + 1)
    for boundary_words, symbol_offset, neighbor_offset in (
        (word_hashes[stops - 1], 1, 0),
        (word_hashes[starts], 0, 1),
    ):
        match_indices = np.flatnonzero(boundary_words[1:] == boundary_words[:-1])
        np.minimum.at(
            extended_lows,
            match_indices + symbol_offset,
            lows[match_indices + neighbor_offset],
        )
        np.maximum.at(
            extended_highs,
            match_indices + symbol_offset,
            highs[match_indices + neighbor_offset],
        )
    run_starts = find_run_starts(names)
    run_lengths = np.diff(run_starts, append=len(names))
    merged = Symbols(names, starts, stops, extended_lows, extended_highs).at(run_starts)
    run_ids = np.flatnonzero(run_lengths > 1)
    repeat_indices = np.flatnonzero(names[1:] == names[:-1]) + 1
    repeat_run_ids = np.repeat(run_ids, run_lengths[run_ids] - 1)
    np.minimum.at(merged.lows, repeat_run_ids, extended_lows[repeat_indices])
    np.maximum.at(merged.highs, repeat_run_ids, extended_highs[repeat_indices])
    np.maximum.at(merged.stops, repeat_run_ids, stops[repeat_indices])
    merged.names[run_ids] = _combine_hashes(
        merged.names[run_ids], run_lengths[run_ids].astype(np.uint64)
    )
    return merged, merged.at(run_ids)


def _compress_pairs(symbols: Symbols, round_number: int) -> tuple[Symbols, Symbols]:
    """Merge adjacent left-right pairs. Returns the compressed sequence and the newly created symbols.

    A left symbol depends on the next symbol, and a right symbol depends on the previous one.
    """
    names, starts, stops, lows, highs = symbols
    is_left = (names >> np.uint64(round_number) & np.uint64(1)).astype(bool)
    neighbor_indices = np.arange(len(names)) + 2 * is_left
    # A symbol whose neighbor is out of bounds gets a context that cannot fit in any window.
    lows = np.minimum(
        lows, np.concatenate([[-1], lows, lows[-1:]], dtype=np.int32)[neighbor_indices]
    )
    highs = np.maximum(
        highs, np.concatenate([highs[:1], highs, stops[-1:] + 1])[neighbor_indices]
    )
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    retained_indices = np.flatnonzero(~np.roll(is_pair_start, 1))
    merged = Symbols(names, starts, stops, lows, highs).at(retained_indices)
    pair_indices = np.flatnonzero(is_pair_start[retained_indices])
    merged.stops[pair_indices] = stops[retained_indices[pair_indices] + 1]
    merged.names[pair_indices] = _combine_hashes(
        merged.names[pair_indices], names[retained_indices[pair_indices] + 1]
    )
    return merged, merged.at(pair_indices)


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix_bits(mix_bits(first) + second)
