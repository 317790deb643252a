"""Word, symbol and repetition statistics, and a basic quality filter for short or repetitive texts."""

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from swarmlens.llm.batches import TokenizedTexts, mix_bits, count_pairs

_SPACES = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 5


class TextStatistics(NamedTuple):
    """Statistics for one text, with words split on ASCII whitespace.

    ``word_chars`` counts the code points in words and ``n_symbols`` the characters ``#*$%&|<>``. ``n_dup_lines`` counts
    the non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words inside any five-word
    window that occurs more than once, including its first occurrence.
    """

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def compute_text_statistics(
    texts: pa.Array, words: TokenizedTexts
) -> list[TextStatistics]:
    """Compute statistics for each full text, using window hashes to limit the repeat search to a few candidates."""
    hashes = np.zeros(len(words.ids), np.uint64)
    for offset in range(_WINDOW_WORDS):
        hashes = mix_bits(hashes + np.roll(words.ids, -offset).astype(np.uint64))
    text_indices, _, window_counts = count_pairs(
        words.owners, (hashes >> np.uint64(33)).view(np.int64)
    )
    may_repeat = np.bincount(text_indices[window_counts > 1], minlength=len(texts)) > 0
    return list(
        map(_measure_text, texts.cast(pa.large_binary()).to_pylist(), may_repeat)
    )


def fails_basic_rule(min_words: int = 10, max_repeat_percent: int = 20) -> Column:
    """Return a predicate on :class:`TextStatistics` columns that flags rows as too short or too repetitive."""
    return (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )


def _measure_text(text: bytes, may_repeat: bool) -> TextStatistics:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return TextStatistics(
        n_words=len(words),
        word_chars=len(text.translate(None, _SPACES).decode()),
        n_symbols=len(text) - len(text.translate(None, _SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words) if may_repeat else 0,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    windows = list(zip(*(words[start:] for start in range(_WINDOW_WORDS))))
    window_counts = Counter(windows)
    n_repeated = prev_stop = 0
    for start, window in enumerate(windows):
        if window_counts[window] > 1:
            n_repeated += start + _WINDOW_WORDS - max(start, prev_stop)
            prev_stop = start + _WINDOW_WORDS
    return n_repeated
