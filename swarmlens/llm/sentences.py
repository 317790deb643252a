"""Split texts into normalized sentences, encoded as input for the subsequence kernel."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swarmlens.llm.batches import find_run_starts, iter_text_slices

SPACE, BREAK = ord(" "), ord("\n")

_OTHER, _LETTER, _WHITE, _STOP = range(4)


@dataclass(frozen=True)
class Sentences:
    """A batch of normalized sentences stored as flat arrays.

    ``codes`` holds the concatenated code points, with single spaces around words and a newline after each sentence.
    ``word_ends`` holds the position of the space after each word, ``sentence_ids`` the sentence index of each word,
    and ``owners`` the text index of each sentence.
    """

    codes: np.ndarray
    word_ends: np.ndarray
    sentence_ids: np.ndarray
    owners: np.ndarray
    n_texts: int

    @staticmethod
    def of(texts: pa.Array) -> Sentences:
        """Split texts into sentences only where whitespace follows one of ``.!?``, with no length limit.

        Words are lowercased runs of letters, marks and digits. Separators collapse to a single space, and runs of the
        same letter are truncated to two. For example, ``W.o-ooor*d`` becomes ``w o oor d``.
        """
        chunks = [_normalize_texts(chunk) for chunk in iter_text_slices(texts)]
        codes, sentence_counts = map(np.concatenate, zip(*chunks))
        word_ends = np.flatnonzero((codes[1:] == SPACE) & (codes[:-1] > SPACE)) + 1
        is_sentence_end = codes[word_ends + 1] == BREAK
        sentence_ids = np.cumsum(is_sentence_end, dtype=np.int32) - is_sentence_end
        return Sentences(
            codes,
            word_ends,
            sentence_ids,
            np.repeat(np.arange(len(texts)), sentence_counts),
            len(texts),
        )

    def text(self, start: int = 0, stop: int | None = None) -> str:
        return _decode_code_points(self.codes[start:stop])

    def text_of(self, mask: np.ndarray) -> str:
        """Return the concatenated text of the sentences selected by ``mask``."""
        return _decode_code_points(
            self.codes[
                np.repeat(
                    mask, np.diff(np.flatnonzero(self.codes == BREAK), prepend=-1)
                )
            ]
        )

    def around(self, word_indices: np.ndarray, span: int) -> list[str]:
        """Return the sentence containing each given word, limited to a window of ``span`` words around it."""
        ids = self.sentence_ids
        starts, stops = (
            np.searchsorted(ids, ids[word_indices], side) for side in ("left", "right")
        )
        starts = np.maximum(starts, np.minimum(word_indices - span // 2, stops - span))
        offsets = np.where(starts > 0, self.word_ends[starts - 1], 0)
        return [
            self.text(*bounds).strip()
            for bounds in zip(
                offsets, self.word_ends[np.minimum(starts + span, stops) - 1]
            )
        ]

    def largest_sums(self, values: np.ndarray, span: int) -> np.ndarray:
        """Return each sentence's maximum rolling sum of ``values`` over ``span`` words, or its total if shorter."""
        ids = self.sentence_ids
        sums = np.add.reduceat(values, find_run_starts(ids))
        starts = np.flatnonzero(ids[span - 1 :] == ids[: max(len(ids) - span + 1, 0)])
        sums[ids[starts]] = -np.inf
        np.maximum.at(
            sums, ids[starts], sum(values[offset:][starts] for offset in range(span))
        )
        return sums


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized code points and the number of sentences in each text."""
    lowercased = pc.utf8_lower(texts)
    codes = np.frombuffer(
        "\n".join(["", *lowercased.to_pylist(), ""]).encode("utf-32-le"), np.uint32
    )
    codes = codes.astype(np.min_scalar_type(codes.max()))
    char_classes = _classify_code_points(codes)
    is_letter = char_classes == _LETTER
    text_ends = np.cumsum(pc.utf8_length(lowercased).to_numpy() + 1)
    sentence_ends = np.append(
        np.flatnonzero((char_classes[:-1] == _STOP) & (char_classes[1:] == _WHITE)),
        text_ends,
    )

    word_ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:]) + 1
    cumulative_word_counts = np.unique(
        np.searchsorted(word_ends, sentence_ends, "right")
    )
    last_word_indices = cumulative_word_counts[cumulative_word_counts > 0] - 1
    sentence_counts = np.bincount(
        np.searchsorted(text_ends, word_ends[last_word_indices]), minlength=len(texts)
    )

    is_letter[2:] &= (codes[2:] != codes[1:-1]) | (codes[2:] != codes[:-2])
    is_letter[word_ends], codes[word_ends] = True, SPACE
    codes = codes[is_letter]
    # Append a newline and the next sentence's leading space to each sentence, then roll the final space to the front.
    positions = np.repeat(np.flatnonzero(codes == SPACE)[last_word_indices] + 1, 2)
    return (
        np.roll(
            np.insert(codes, positions, np.resize([BREAK, SPACE], len(positions))), 1
        ),
        sentence_counts,
    )


def _decode_code_points(codes: np.ndarray) -> str:
    return codes.tobytes().decode(
        {1: "latin-1", 2: "utf-16-le", 4: "utf-32-le"}[codes.itemsize]
    )


def _classify_code_points(codes: np.ndarray) -> np.ndarray:
    lookup = np.full(int(codes.max()) + 1, _OTHER, np.uint8)
    for code in [
        *range(min(len(lookup), 128)),
        *np.unique(codes[codes >= 128]).tolist(),
    ]:
        if unicodedata.category(character := chr(code))[0] in "LMN":
            lookup[code] = _LETTER
        elif character.isspace():
            lookup[code] = _WHITE
        elif character in ".!?":
            lookup[code] = _STOP
    return lookup[codes]
