"""Tokenize full texts, caching each distinct word's encoding within a task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swarmlens.llm.batches import concat_ranges
from swarmlens.llm.vocabularies import TEXT_START, Encode

_REMEMBERED_PRE_TOKENS = 500_000
# Second-to-last UTF-8 byte of every non-ASCII whitespace character and of SentencePiece's space marker.
_MAY_BE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x96, 0x9A, 0xC2])


class Tokenizer:
    """Caching tokenizer for multiple vocabularies. The output is identical to encoding each text in a single call."""

    def __init__(self, encoders: Sequence[Encode]):
        self._encoders = encoders
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of text indices and token ids for each vocabulary."""
        pieces, text_indices = pre_tokens(texts)
        cache_indices = self._learn(pieces)
        for tokens, sizes in self._encoded:
            counts = sizes[cache_indices]
            yield np.repeat(text_indices, counts), tokens[
                concat_ranges((np.cumsum(sizes) - sizes)[cache_indices], counts)
            ]

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        if len(self._known) > _REMEMBERED_PRE_TOKENS:
            self._forget()
        dict_array = pa.concat_arrays([self._known, pieces]).dictionary_encode()
        uncached = (
            dict_array.dictionary[len(self._known) :]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        self._encoded = [
            tuple(map(np.append, cached, encode(uncached)))
            for cached, encode in zip(self._encoded, self._encoders)
        ]
        cache_indices, self._known = (
            dict_array.indices[len(self._known) :].to_numpy(),
            dict_array.dictionary,
        )
        return cache_indices

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._encoded = [
            (np.zeros(0, np.int32), np.zeros(0, np.int32)) for _ in self._encoders
        ]


def pre_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into pre-tokens and return them with their text indices. No token crosses a split.

    A text is split before each space that follows non-whitespace, unless the space is its last character. The first
    pre-token starts with :data:`TEXT_START`, so every pre-token has a one-character prefix.
    """
    joined = TEXT_START.encode().join([b"", *texts.cast(pa.large_binary()).to_pylist()])
    raw = np.frombuffer(joined, np.uint8)
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    is_boundary = np.append(raw == ord(" "), True)
    space_positions = np.flatnonzero(is_boundary[:-1])
    is_boundary[space_positions] = (
        raw[space_positions - 1] > ord(" ")
    ) & ~_MAY_BE_SPACE[raw[space_positions - 2]]
    is_boundary[text_ends - 1] = False
    is_boundary[np.append(0, text_ends)] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(joined)
    )
    return pieces, np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(offsets, text_ends), prepend=0)
    )
