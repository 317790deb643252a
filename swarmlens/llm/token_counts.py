"""Token counts under a unigram model, using Viterbi segmentation over a prefix trie.

The best segmentation of a prefix doesn't depend on what follows it. The distinct pre-tokens of each batch are
therefore inserted into a trie, and each node's forward score is computed once for all pre-tokens with that prefix. A
pre-token's count is stored at its terminal node and reused for every occurrence.
"""

import math
import re
from collections import deque
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.llm.batches import TokenizedTexts, measure_text
from swarmlens.llm.corpus import KeepColumns
from swarmlens.llm.vocabularies import Vocabulary

STANDARD_VOCABULARY = "piece_bpe_32k.model"

# As in SentencePiece, an out-of-vocabulary character scores this much below the rarest piece.
_UNKNOWN_PENALTY = 10.0
# The trie is built one level at a time. Longer pre-tokens gain little from shared prefixes and are segmented separately.
_MAX_TRIE_DEPTH = 256
_CHARACTER_BITS = 21


class UnigramModel:
    """The pieces of a SentencePiece vocabulary with their log probabilities.

    A unigram vocabulary provides log probabilities directly. A BPE vocabulary has only merge ranks, which are converted
    to probabilities using Zipf's law. Its counts then reflect the most likely segmentation, not greedy merging.
    """

    def __init__(self, vocabulary: Vocabulary):
        model = vocabulary.sentencepiece()
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        all_ids = list(range(model.vocab_size()))
        ids = [
            index
            for index, *flags in zip(
                all_ids, *(check(all_ids) for check in special_checks)
            )
            if not any(flags)
        ]
        scores = model.get_score(ids)
        if all(score.is_integer() for score in scores):
            harmonic = sum(1 / rank for rank in range(1, len(ids) + 1))
            scores = [-math.log(rank * harmonic) for rank in range(1, len(ids) + 1)]
        self.scores = dict(zip(model.id_to_piece(ids), scores))
        self.unknown_score = min(scores) - _UNKNOWN_PENALTY
        self.has_byte_fallback = any(model.is_byte(all_ids))
        self._normalize = model.normalize
        self._index_endings()
        spans_lines = any("\n" in piece for piece in self.scores)
        self._pre_token = re.compile("▁*[^▁]+|▁+" if spans_lines else "▁*[^▁\n]+|▁+|\n")

    def pre_tokens(self, text: str) -> list[str]:
        """Normalize the text and split it at boundaries no piece can span: before runs of spaces and around newlines."""
        return self._pre_token.findall(self._normalize(text))

    def extend(self, suffix_ids: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Prepend each character to its suffix and return the new suffix ID, or 0 if no piece has that suffix."""
        edges = suffix_ids << _CHARACTER_BITS | code_points
        positions = np.searchsorted(self._edges, edges).clip(max=len(self._edges) - 1)
        return np.where(self._edges[positions] == edges, self._targets[positions], 0)

    def fallback_tokens(self, code_points: np.ndarray | int) -> np.ndarray | int:
        """Return the number of tokens needed to encode each out-of-vocabulary character."""
        return 1 + self.has_byte_fallback * sum(
            code_points >= boundary for boundary in (0x80, 0x800, 0x10000)
        )

    def segment_alone(self, pre_token: str) -> tuple[float, int]:
        """Compute the score and token count of a single pre-token in constant memory."""
        prefix_states = deque([(0.0, 0)], self._longest_piece)
        for end, char in enumerate(pre_token, 1):
            best = (-math.inf, 0)
            if char not in self.scores:
                best = (
                    prefix_states[0][0] + self.unknown_score,
                    prefix_states[0][1] + self.fallback_tokens(ord(char)),
                )
            for length, (score, count) in enumerate(prefix_states, 1):
                piece_score = self._endings.get(pre_token[end - length : end])
                if piece_score is None:
                    break
                if score + piece_score >= best[0]:
                    best = (score + piece_score, count + 1)
            prefix_states.appendleft(best)
        return prefix_states[0]

    def _index_endings(self) -> None:
        """Index all piece suffixes so that the search for a prefix's last piece can stop at the first miss."""
        suffixes = (
            piece[start:] for piece in self.scores for start in range(len(piece))
        )
        self._endings = dict.fromkeys(["", *suffixes], -math.inf) | self.scores
        self._longest_piece = max(map(len, self.scores))
        self.ending_scores = np.array(list(self._endings.values()))
        suffix_ids = {suffix: index for index, suffix in enumerate(self._endings)}
        edges = np.array(
            [
                suffix_ids[suffix[1:]] << _CHARACTER_BITS | ord(suffix[0])
                for suffix in suffix_ids
                if suffix
            ]
        )
        self._edges, self._targets = np.sort(edges), np.argsort(edges) + 1


class ForwardTrie:
    """A trie of distinct pre-tokens. ``scores`` and ``counts`` hold the result at each pre-token's terminal node."""

    def __init__(self, model: UnigramModel, pre_tokens: Sequence[str]):
        self._model = model
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        starts = np.cumsum(lengths) - lengths
        is_too_long = lengths > _MAX_TRIE_DEPTH
        self._parents, self._characters, self._counts = np.zeros(
            (3, lengths[~is_too_long].sum() + 1), np.int32
        )
        self._scores = np.zeros(len(self._parents))
        self.n_nodes = 1

        terminals = np.zeros(len(pre_tokens), np.int64)
        active, depth = np.flatnonzero(~is_too_long), 0
        while len(active := active[lengths[active] > depth]):
            edges = (
                terminals[active] << _CHARACTER_BITS
                | code_points[starts[active] + depth]
            )
            edges, children = np.unique(edges, return_inverse=True)
            terminals[active] = self._add_level(edges)[children]
            depth += 1
        self.scores, self.counts = self._scores[terminals], self._counts[terminals]
        for index in np.flatnonzero(is_too_long):
            self.scores[index], self.counts[index] = model.segment_alone(
                pre_tokens[index]
            )

    def _add_level(self, edges: np.ndarray) -> np.ndarray:
        """Add a node for each edge and compute its best segmentation. Ties go to the longest last piece."""
        level = np.arange(self.n_nodes, self.n_nodes + len(edges))
        self.n_nodes += len(edges)
        parents, code_points = np.divmod(edges, 2**_CHARACTER_BITS)
        self._parents[level], self._characters[level] = parents, code_points
        self._scores[level] = self._scores[parents] + self._model.unknown_score
        self._counts[level] = self._counts[parents] + self._model.fallback_tokens(
            code_points
        )

        nodes = level
        ancestors = level
        suffix_ids = np.zeros_like(level)
        while len(nodes):
            suffix_ids = self._model.extend(suffix_ids, self._characters[ancestors])
            ancestors = self._parents[ancestors]
            scores = self._scores[ancestors] + self._model.ending_scores[suffix_ids]
            improved = np.flatnonzero(scores >= self._scores[nodes])
            self._scores[nodes[improved]] = scores[improved]
            self._counts[nodes[improved]] = self._counts[ancestors[improved]] + 1
            extendable = np.flatnonzero((suffix_ids > 0) & (ancestors > 0))
            nodes = nodes[extendable]
            ancestors = ancestors[extendable]
            suffix_ids = suffix_ids[extendable]
        return level


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary | None = None,
    *,
    keep: KeepColumns = ("doc_id",),
) -> DataFrame:
    """Return ``<keep>, n_pre_tokens, n_tokens, log_probability`` for the most likely segmentation of each full ``text``.

    Requires no shuffle, and each trie is bounded by its batch size. Null or empty text has a count of 0. An
    out-of-vocabulary character counts as one token per UTF-8 byte, or as a single token if the vocabulary has no byte
    fallback. Ties go to the segmentation with the longest last piece. Duplicate rows are counted separately, empty
    input produces empty output, and other columns are ignored.
    """
    vocabulary = vocabulary or Vocabulary.load(STANDARD_VOCABULARY)
    schema = "n_pre_tokens bigint, n_tokens bigint, log_probability double"
    counts = measure_text(lambda: partial(_count, UnigramModel(vocabulary)), schema)
    return docs.select(F.struct(*keep).alias("row"), counts.alias("counts")).select(
        "row.*", "counts.*"
    )


def _count(model: UnigramModel, texts: pa.Array) -> dict[str, Sequence]:
    pre_tokens = pa.array(
        map(model.pre_tokens, texts.to_pylist()), pa.list_(pa.string()), size=len(texts)
    )
    encoded = pre_tokens.flatten().dictionary_encode()
    doc_indices = pc.list_parent_indices(pre_tokens)
    tokenized = TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        doc_indices.to_numpy(),
        len(texts),
    )
    trie = ForwardTrie(model, tokenized.vocabulary.to_pylist())
    return {
        "n_pre_tokens": tokenized.counts,
        "n_tokens": tokenized.total(trie.counts).astype(np.int64),
        "log_probability": tokenized.total(trie.scores),
    }
