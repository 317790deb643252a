"""Language identification with error-correcting output codes (ECOC).

Each language is assigned a codeword, and one binary classifier over hashed character n-grams predicts each bit. The
predicted language is the one with the nearest codeword under the loss-weighted decoding of Escalera, Pujol and Radeva,
which tolerates a few misclassified bits. A text that lies between codewords is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.llm.batches import (
    TokenizedTexts,
    matches,
    measure_text,
    concat_ranges,
    mix_bits,
    sanitize_text,
)
from swarmlens.llm.corpus import (
    KeepColumns,
    collect_examples,
    document_key,
    sample_per_label,
)

UNDETERMINED = "und"

_BUCKET_BITS = 17
_MAX_NGRAM_LENGTH = 4
_CHARS_AT_ONCE = 2**16
# Up to this many languages, use an exhaustive code with one bit for every binary split of the languages.
_MAX_EXHAUSTIVE_LANGUAGES = 6
# Snippet lengths in words. Training on snippets lets the model classify short texts too.
_SNIPPET_WORDS = (2, 4, 8, 16, 32)
_SNIPPETS_PER_STEP = 256
_MIN_TRAINING_STEPS = 150
_LEARNING_RATE = 0.5
# Margins grow with the square root of the n-gram count up to this cap, so long mixed-language texts stay ambiguous.
_NGRAM_SATURATION_COUNT = 200


@dataclass(frozen=True)
class LanguageModel:
    """A fitted ECOC language classifier.

    ``codewords`` and ``reliability`` have one row per language, and ``weights`` has one row per bit. ``reliability``
    is the per-bit accuracy on a language's held-out snippets, normalized to sum to 1. The model takes 0.5 MB per bit,
    and the number of bits grows only logarithmically with the number of languages.
    """

    languages: Sequence[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted exponential loss of each text's margins against each language's codeword."""
        losses = [np.exp(np.clip(-sign * margins, -30, 30)) for sign in (1, -1)]
        loss_weights = [self.reliability * (self.codewords == sign) for sign in (1, -1)]
        return np.einsum("stb,slb->tl", losses, loss_weights)

    def predict(self, texts: pa.Array) -> dict[str, Sequence]:
        tokens = TokenizedTexts.of(texts)
        ngram_counts = np.zeros(len(tokens.vocabulary))
        weight_sums = np.zeros((len(self.weights), len(ngram_counts)))
        for word_ids, buckets in _iter_hashed_ngrams(tokens.vocabulary):
            start = word_ids.min()
            n_words = np.ptp(word_ids) + 1
            ngram_counts[start : start + n_words] += np.bincount(word_ids - start)
            weight_sums[:, start : start + n_words] += _sum_by_group(
                self.weights, word_ids - start, buckets, n_words
            )
        margins = np.stack(
            [tokens.total(row) for row in weight_sums]
        ) * _length_normalization(tokens.total(ngram_counts))
        distances = self.distances(margins.T)
        is_classifiable = matches(texts, r"\pL") & (
            list(self.languages) != [UNDETERMINED]
        )
        return {
            "lang_pred": np.where(
                is_classifiable,
                np.array(self.languages)[distances.argmin(axis=1)],
                UNDETERMINED,
            ),
            "score": is_classifiable
            / (distances.min(axis=1, keepdims=True) / distances).sum(axis=1),
        }


def fit_language_model(
    docs: DataFrame,
    *,
    rows_per_language: int = 1000,
    chars_per_language: int = 500_000,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on a sample of ``doc_id, text, lang`` rows, capped by rows and characters per language.

    Rows with a null ``lang`` or no text are ignored. A text that exceeds the character budget on its own is truncated
    to the budget left by the other texts. Input with more than ``max_languages`` languages is rejected. A model trained
    on one language always predicts that language, and a model trained on none predicts ``und``.
    """
    labelled_df = docs.select(
        document_key(), sanitize_text(), F.col("lang").cast("string").alias("label")
    )
    sample_df = sample_per_label(
        labelled_df, rows_per_language, F.col("document"), max_languages
    )
    texts, labels = collect_examples(sample_df, chars_per_language)
    languages, classes = np.unique(labels or [UNDETERMINED], return_inverse=True)
    rng = np.random.default_rng(0)
    codewords = build_codebook(len(languages), rng)
    snippets = _Snippets(TokenizedTexts.of(pa.array(texts, pa.string())), classes)
    held_out_ids, train_ids = np.split(
        rng.permutation(len(snippets.classes)), [len(snippets.classes) // 10]
    )
    weights = _fit_bit_classifiers(snippets, train_ids, codewords)
    return LanguageModel(
        languages.tolist(),
        codewords,
        _estimate_bit_reliability(snippets, held_out_ids, codewords, weights),
        weights,
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.9,
    keep: KeepColumns = ("doc_id",),
) -> DataFrame:
    """Predict the language of each full ``text`` without a shuffle, returning ``<keep>, lang_pred, score, ambiguous``.

    ``score`` is the normalized inverse distance to the nearest codeword, and texts scoring below ``min_score`` are
    flagged as ``ambiguous``. Null texts and texts without letters get ``und`` with a score of 0. Ties go to the
    language that sorts first. Long words are not truncated, duplicate rows get the same result, and empty input gives
    empty output. The prediction depends only on the ``text`` column.
    """
    prediction = measure_text(lambda: model.predict, "lang_pred string, score double")
    predictions_df = docs.select(
        F.struct(*keep).alias("row"), prediction.alias("guess")
    )
    return predictions_df.select(
        "row.*", "guess.*", (F.col("guess.score") < min_score).alias("ambiguous")
    )


def build_codebook(n_languages: int, rng: np.random.Generator) -> np.ndarray:
    """Build +1/-1 codewords: an exhaustive code for few languages, else the best-separated of many random codes."""
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, max(2 ** (n_languages - 1), 2))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    balanced_code = np.tile(
        np.resize([1, -1], n_languages)[:, None],
        int(np.ceil(10 * np.log2(n_languages))),
    )
    pairs = np.triu_indices(n_languages, 1)
    return min(
        (rng.permuted(balanced_code, axis=0) for _ in range(200)),
        key=lambda code: (code @ code.T)[pairs].max(),
    )


class _Snippets:
    """Training texts split into snippets of consecutive words."""

    def __init__(self, tokens: TokenizedTexts, classes: np.ndarray):
        offsets = np.cumsum(np.resize(_SNIPPET_WORDS, len(tokens.ids) // 2))
        self._starts = np.union1d(
            offsets[offsets < len(tokens.ids)],
            np.flatnonzero(np.diff(tokens.owners, prepend=-1)),
        )
        self._lengths = np.diff(self._starts, append=len(tokens.ids))
        self._word_ids = tokens.ids
        self.classes = classes[tokens.owners[self._starts]]
        word_ids, buckets = np.hstack(
            [np.zeros((2, 0), np.int32), *_iter_hashed_ngrams(tokens.vocabulary)],
            dtype=np.int32,
        )
        self._buckets = buckets[np.argsort(word_ids, kind="stable")]
        self._gram_counts = np.bincount(word_ids, minlength=len(tokens.vocabulary))
        self._gram_starts = np.cumsum(self._gram_counts) - self._gram_counts

    def features(self, batch: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's snippet position in ``batch``, its hash bucket, and each snippet's scale factor."""
        word_ids = self._word_ids[
            concat_ranges(self._starts[batch], self._lengths[batch])
        ]
        batch_positions = np.repeat(
            np.repeat(np.arange(len(batch)), self._lengths[batch]),
            self._gram_counts[word_ids],
        )
        buckets = self._buckets[
            concat_ranges(self._gram_starts[word_ids], self._gram_counts[word_ids])
        ]
        return (
            batch_positions,
            buckets,
            _length_normalization(np.bincount(batch_positions, minlength=len(batch))),
        )


def _fit_bit_classifiers(
    snippets: _Snippets, train_ids: np.ndarray, codewords: np.ndarray
) -> np.ndarray:
    """Fit one logistic regression per bit with AdaGrad, weighting samples so that all languages count equally."""
    weights = np.zeros((codewords.shape[1], 2**_BUCKET_BITS), np.float32)
    if len(codewords) == 1 or not len(train_ids):
        return weights
    squared_gradient_sums = np.full_like(weights, 0.1)
    sample_weights = (
        len(snippets.classes)
        / len(codewords)
        / np.bincount(snippets.classes)[snippets.classes]
    )
    batches = np.array_split(train_ids, -(-len(train_ids) // _SNIPPETS_PER_STEP))
    for batch in batches * -(-_MIN_TRAINING_STEPS // len(batches)):
        batch_positions, buckets, scale = snippets.features(batch)
        margins = _sum_by_group(weights, batch_positions, buckets, len(batch)) * scale
        errors = (
            (np.tanh(margins / 2) - codewords[snippets.classes[batch]].T)
            / 2
            * sample_weights[batch]
            * scale
        )
        active_buckets, bucket_indices = np.unique(buckets, return_inverse=True)
        gradient = _sum_by_group(
            errors, bucket_indices, batch_positions, len(active_buckets)
        )
        squared_gradient_sums[:, active_buckets] += gradient**2
        weights[:, active_buckets] -= (
            _LEARNING_RATE
            * gradient
            / np.sqrt(squared_gradient_sums[:, active_buckets])
        )
    return weights


def _estimate_bit_reliability(
    snippets: _Snippets,
    held_out_ids: np.ndarray,
    codewords: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    n_correct = np.ones(codewords.shape)
    for batch in np.array_split(
        held_out_ids, len(held_out_ids) // _SNIPPETS_PER_STEP + 1
    ):
        batch_positions, buckets, _ = snippets.features(batch)
        classes = snippets.classes[batch]
        np.add.at(
            n_correct,
            classes,
            _sum_by_group(weights, batch_positions, buckets, len(batch)).T
            * codewords[classes]
            > 0,
        )
    return n_correct / n_correct.sum(axis=1, keepdims=True)


def _iter_hashed_ngrams(words: pa.Array) -> Iterator[np.ndarray]:
    """Yield the word index and hash bucket of each character n-gram, one window at a time.

    Words are lowercased, stripped to letters and combining marks, and padded with a space on each side. Windows
    overlap, and each n-gram is emitted only by the window in which it starts.
    """
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", "")
    padded_text = "".join(f" {word} " for word in letters.to_pylist())
    n_spaces = 0
    for offset in range(0, len(padded_text), _CHARS_AT_ONCE):
        window = padded_text[offset : offset + _CHARS_AT_ONCE + _MAX_NGRAM_LENGTH - 1]
        code_points = np.frombuffer(window.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        word_ids = (n_spaces + np.cumsum(code_points == ord(" ")) - 1) // 2
        n_spaces += window.count(" ", 0, _CHARS_AT_ONCE)
        hashes = np.zeros_like(code_points)
        has_letter = np.zeros(len(code_points), bool)
        ngrams_by_length = []
        for shift in range(_MAX_NGRAM_LENGTH):
            last_chars = code_points[shift : shift + _CHARS_AT_ONCE]
            hashes = mix_bits(hashes[: len(last_chars)] + last_chars)
            has_letter = has_letter[: len(last_chars)] | (last_chars != ord(" "))
            valid_starts = np.flatnonzero(
                has_letter
                & (
                    word_ids[: len(last_chars)]
                    == word_ids[shift : shift + len(last_chars)]
                )
            )
            ngrams_by_length.append(
                (
                    word_ids[valid_starts],
                    (hashes[valid_starts] >> np.uint64(64 - _BUCKET_BITS)).view(
                        np.int64
                    ),
                )
            )
        if (ngrams := np.hstack(ngrams_by_length)).size:
            yield ngrams


def _sum_by_group(
    matrix: np.ndarray, groups: np.ndarray, columns: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the entries at ``columns`` by group, for each row of ``matrix``."""
    return np.stack([np.bincount(groups, row[columns], n_groups) for row in matrix])


def _length_normalization(ngram_counts: np.ndarray) -> np.ndarray:
    return np.sqrt(np.minimum(ngram_counts, _NGRAM_SATURATION_COUNT)) / np.maximum(
        ngram_counts, 1
    )
