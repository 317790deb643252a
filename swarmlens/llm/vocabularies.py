"""Load the vocabulary files of public tokenizers and build encoders from them."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import regex
import sentencepiece
import tiktoken

# Vocabularies are broadcast, so larger files are rejected. Public vocabularies are only a few megabytes.
MAX_FILE_BYTES = 64 * 2**20

# Regex that byte-level BPE vocabularies use to split text before merging.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's regex engine overflows its stack on runs of about a million characters.
_LONGEST_SAFE_RUN = 100_000

# A pre-token starts with a space, or with this marker if it is the first in its text.
TEXT_START = "\n"
# Maps pre-tokens to their concatenated token IDs and the token count of each pre-token.
Encode = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
# Cannot occur inside a pre-token, which would have been split at the space.
_SEPARATOR = "\x7f\x7f |"


@dataclass(frozen=True)
class Encoder:
    """An encoding function and an ``is_fallback`` mask of the token IDs that represent raw bytes."""

    encode: Encode
    is_fallback: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """The content of a SentencePiece ``.model`` or a ``.tiktoken`` rank file."""

    name: str
    content: bytes

    @staticmethod
    def load(name: str, folder: str | None = None) -> Vocabulary:
        """Read a vocabulary file on the driver. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
        if (
            not (folder := folder or os.environ.get("TOKENIZER_DIR"))
            and not Path(name).is_file()
        ):
            raise FileNotFoundError(
                f"can't find {name}: pass its folder, or set TOKENIZER_DIR in the environment"
            )
        path = Path(folder or ".", name)
        if path.suffix not in (".model", ".tiktoken"):
            raise ValueError(f"{path} is neither a .model nor a .tiktoken file")
        if path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} has more than {MAX_FILE_BYTES} bytes")
        return Vocabulary(path.name, path.read_bytes())

    def sentencepiece(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    def encoder(self) -> Encoder:
        return (
            self._piece_encoder()
            if self.name.endswith(".model")
            else self._byte_encoder()
        )

    def _piece_encoder(self) -> Encoder:
        model = self.sentencepiece()
        # Most models prepend a space (the dummy prefix), which replaces the pre-token's own leading space.
        adds_space = model.normalize("a") != "a"

        def encode(pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
            texts = [
                pre_token[1:] if adds_space else pre_token.removeprefix(TEXT_START)
                for pre_token in pre_tokens
            ]
            return _flatten_token_ids(model.encode(texts, num_threads=1))

        return Encoder(encode, np.array(model.is_byte(list(range(model.vocab_size())))))

    def _byte_encoder(self) -> Encoder:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.content.splitlines())
        }
        separator_id = max(ranks.values()) + 1

        @cache
        def get_encoding(pattern: str) -> tiktoken.Encoding:
            special_tokens = {_SEPARATOR: separator_id}
            return tiktoken.Encoding(
                self.name,
                pat_str=pattern,
                mergeable_ranks=ranks,
                special_tokens=special_tokens,
            )

        def encode_long_text(text: str) -> list[int]:
            runs = regex.findall(_BYTE_LEVEL_SPLIT, text)
            return list(
                chain.from_iterable(map(get_encoding("(?s).+").encode_ordinary, runs))
            )

        def encode(pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
            texts = [pre_token.removeprefix(TEXT_START) for pre_token in pre_tokens]
            encoding = get_encoding(_BYTE_LEVEL_SPLIT)
            if max(map(len, texts), default=0) > _LONGEST_SAFE_RUN:
                encoders = (
                    (
                        encode_long_text
                        if len(text) > _LONGEST_SAFE_RUN
                        else encoding.encode_ordinary
                    )
                    for text in texts
                )
                return _flatten_token_ids(
                    [encoder(text) for encoder, text in zip(encoders, texts)]
                )
            tokens = encoding.encode_to_numpy(
                _SEPARATOR.join([*texts, ""]), allowed_special="all"
            ).view(np.int32)
            return (
                tokens[tokens != separator_id],
                np.diff(np.flatnonzero(tokens == separator_id), prepend=-1) - 1,
            )

        is_fallback = np.zeros(separator_id, bool)
        is_fallback[
            [
                rank
                for token, rank in ranks.items()
                if token.decode(errors="ignore").encode() != token
            ]
        ] = True
        return Encoder(encode, is_fallback)


def _flatten_token_ids(
    encoded: Sequence[Sequence[int]],
) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(encoded), np.int32), np.fromiter(
        map(len, encoded), np.int32
    )
