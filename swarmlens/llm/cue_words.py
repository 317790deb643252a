"""Selects cue words that are predictive of document-level labels."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swarmlens.llm.batches import TokenizedTexts, release_memory, count_pairs

# A stem is a word prefix or a whole word.
_STEM_LENGTHS = range(3, 9)
# Penalty for a stem occurring in negative texts, relative to its gain from positive texts.
_MISS_PENALTY = 2.0
# A text's weight is multiplied by this factor for each selected stem that covers it.
_EXPLAINED_WEIGHT = 0.3


def select_cue_words(
    sample: TokenizedTexts, is_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of all words predictive of ``is_positive``, and of the top word of each significant stem.

    Stems are selected greedily, as in boosting: a stem is rewarded for its weight in positive texts and penalized
    for its weight in negative ones, and the texts it covers are then down-weighted. This gives rare languages their
    own cues and stops a cluster of similar texts from having all its words selected. Stems that aren't statistically
    significant are only used for texts that remain uncovered. Selection continues until no stem has a positive gain,
    and returns no cues unless both classes are present.
    """
    if is_positive.all() or not is_positive.any() or not len(sample.ids):
        return np.zeros(0, int), np.zeros(0, int)
    stem_index = _StemIndex(sample.vocabulary)
    release_memory()
    text_ids, word_ids, term_freqs = _normalized_term_frequencies(sample)
    release_memory()
    is_cue = np.zeros(len(sample.vocabulary), bool)
    neg_support = (
        np.bincount(word_ids, term_freqs * ~is_positive[text_ids], len(is_cue))
        / (~is_positive).sum()
    )
    class_counts = [
        stem_index.total(np.bincount(word_ids, mask[text_ids], len(is_cue)))
        for mask in (is_positive, ~is_positive)
    ]
    text_ids, word_ids, term_freqs = [
        array[is_positive[text_ids]] for array in (text_ids, word_ids, term_freqs)
    ]
    release_memory()

    top_word_ids = []
    text_weights = is_positive * 1.0
    for is_eligible, decay_factor in (
        (_is_significant(*class_counts), _EXPLAINED_WEIGHT),
        (class_counts[0] > 0, 0.0),
    ):
        text_weights = np.floor(text_weights)
        text_ids, word_ids, term_freqs = [
            array[text_weights[text_ids] > 0]
            for array in (text_ids, word_ids, term_freqs)
        ]
        costs = np.where(
            is_eligible, _MISS_PENALTY * np.sqrt(stem_index.total(neg_support)), np.inf
        )
        while True:
            pos_support = (
                np.bincount(word_ids, term_freqs * text_weights[text_ids], len(is_cue))
                * ~is_cue
                / is_positive.sum()
            )
            gains = np.sqrt(stem_index.total(pos_support)) - costs
            if gains.max() <= 0:
                break
            costs[gains.argmax()] = np.inf
            cue_ids = stem_index.words_with(gains.argmax())
            cue_ids = cue_ids[
                top_k_indices(pos_support[cue_ids] - neg_support[cue_ids], len(cue_ids))
            ]
            is_cue[cue_ids] = True
            if decay_factor:
                top_word_ids.extend(cue_ids[:1])
            text_weights[
                np.unique(text_ids[np.isin(word_ids, cue_ids)])
            ] *= decay_factor
    return np.flatnonzero(is_cue), np.array(top_word_ids, int)


def top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest positive values."""
    positive_indices = np.flatnonzero(values > 0)
    return positive_indices[np.argsort(-values[positive_indices], kind="stable")[:k]]


def _normalized_term_frequencies(
    sample: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text ids, word ids and term frequencies normalized by the square root of the text's word count."""
    text_ids, word_ids, term_counts = (
        column.astype(np.int32) for column in count_pairs(sample.owners, sample.ids)
    )
    return text_ids, word_ids, term_counts / np.sqrt(sample.counts)[text_ids]


class _StemIndex:
    """Assigns integer ids to the stems of a vocabulary."""

    def __init__(self, vocabulary: pa.Array):
        padded_words = pc.binary_join_element_wise(vocabulary, "", " ")
        lengths = pc.utf8_length(padded_words).to_numpy()
        self._count, self._stems = 0, []
        for previous_length, length in pairwise([0, *_STEM_LENGTHS, None]):
            word_ids = np.flatnonzero(lengths > previous_length).astype(np.int32)
            stems = pc.utf8_slice_codeunits(
                padded_words.take(word_ids), 0, length
            ).dictionary_encode()
            self._stems.append((word_ids, stems.indices.to_numpy() + self._count))
            self._count += len(stems.dictionary)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word ``values`` by stem."""
        totals = np.zeros(self._count)
        for word_ids, stem_ids in self._stems:
            np.add.at(totals, stem_ids, values[word_ids])
        return totals

    def words_with(self, stem_id: int) -> np.ndarray:
        return np.concatenate(
            [word_ids[stem_ids == stem_id] for word_ids, stem_ids in self._stems]
        )


def _is_significant(pos_counts: np.ndarray, neg_counts: np.ndarray) -> np.ndarray:
    """Apply a likelihood-ratio test to each stem's positive rate, correcting for multiple comparisons."""
    base_rate = (pos_counts.sum() + 1) / (pos_counts.sum() + neg_counts.sum() + 2)
    trials = np.maximum(pos_counts + neg_counts, 1)
    outcomes = (
        (pos_counts, trials * base_rate),
        (neg_counts, trials * (1 - base_rate)),
    )
    return sum(
        observed * np.log(np.maximum(observed, 1) / expected)
        for observed, expected in outcomes
    ) > np.log(len(pos_counts))
