"""Toxicity classification using a support vector machine (SVM) with a subsequence string kernel.

The kernel matches character subsequences within a sentence, across spaces and punctuation, and allows gaps. As a
result, ``in sult``, ``i.n.s.u.l.t``, ``inxsulzt`` and ``you-insult`` are all similar to ``insult``. The SVM is trained
on labelled sentences using a Nyström approximation with a few hundred landmarks: fragments of insults and of hard
negatives (non-toxic text that is easily misclassified). A document is scored by its most toxic sentences, regardless
of their position.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.llm.batches import MeasureFn, measure_text, release_memory
from swarmlens.llm.corpus import (
    KeepColumns,
    collect_examples,
    null_to_empty,
    sample_per_label,
)
from swarmlens.llm.labelled_sentences import LabelledSentences
from swarmlens.llm.margin_fits import fit_platt, fit_svm, sigmoid
from swarmlens.llm.sentences import BREAK, Sentences
from swarmlens.llm.subsequence_kernel import Landmarks, SubsequenceKernel


@dataclass(frozen=True)
class TrainingConfig:
    """SVM hyperparameters and training data limits.

    The sample is limited to ``rows_per_class`` labelled rows and ``chars_per_class`` characters of their distinct
    texts. The first of the ``passes`` uses up to ``sentences_per_class`` of their sentences, plus ``n_disguises``
    non-toxic sentences augmented with an obfuscated insult. Each later pass adds up to ``sentences_per_class // 2``
    hard negatives from the previous pass. Half of the ``n_landmarks`` come from hard negatives, and the rest are
    fragments of insults that occur in at least ``min_texts`` toxic texts. The landmark limit is exceeded only to cover
    every significant insult.

    A sentence longer than ``span`` words is scored by its highest-scoring sliding window of ``span`` words.
    """

    rows_per_class: int = 2500
    chars_per_class: int = 6_000_000
    sentences_per_class: int = 3000
    n_disguises: int = 4000
    passes: int = 3
    n_landmarks: int = 448
    min_texts: int = 3
    span: int = 12
    penalty: float = 0.5
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM. A sentence's margin is ``bias`` plus its landmark similarities weighted by ``coefficients``.

    ``slope`` and ``intercept`` are the Platt scaling parameters that map a document's aggregated margin to log odds.
    """

    kernel: SubsequenceKernel
    span: int
    landmarks: Sequence[str]
    coefficients: np.ndarray
    bias: float
    slope: float
    intercept: float

    def scorer(self) -> MeasureFn:
        landmarks = Landmarks(self.kernel, self.landmarks)

        def score_batch(texts: pa.Array) -> dict[str, Sequence]:
            sentences = Sentences.of(texts)
            word_scores = landmarks.expansion(
                sentences.codes, sentences.word_ends, self.coefficients
            )
            margins = self.bias + sentences.largest_sums(word_scores, self.span)
            return {
                "score": sigmoid(
                    self.slope * _aggregate_margins(sentences, margins) + self.intercept
                ).round(9),
                "n_toxic_sentences": np.bincount(
                    sentences.owners[margins > 0], minlength=len(texts)
                ),
            }

        return score_batch


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``). Texts may be sentences or documents.

    Null IDs, labels and texts are ignored, and an ID with conflicting labels is treated as toxic. A text that exceeds
    the sample budget on its own is used last and truncated to fit. If either class has no examples, the model predicts
    a constant score: the smoothed fraction of toxic examples.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int") > 0).alias("label")
    )
    sample = sample_per_label(
        doc_labels, config.rows_per_class, F.col("doc_id"), max_labels=2
    )
    examples = docs.select("doc_id", null_to_empty("text").alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    texts, is_toxic = collect_examples(examples, config.chars_per_class)
    texts = pa.array(texts, pa.string())
    release_memory()
    sentences = Sentences.of(texts)
    del texts
    release_memory()
    model = _train_with_hard_negatives(sentences, np.array(is_toxic, bool), config)
    del sentences
    release_memory()
    return model


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.3,
    keep: KeepColumns = ("doc_id",),
) -> DataFrame:
    """Return ``<keep>, score, predicted, n_toxic_sentences`` for each full ``text``, without a shuffle.

    ``score`` is the probability that the text is toxic, and ``predicted`` is 1 if it is at or above ``threshold``.
    Null or empty text is scored like non-toxic text, and long words and sentences are never truncated. Duplicate rows
    get the same score, empty input produces empty output, and only the ``text`` column affects the score.
    """
    result = measure_text(model.scorer, "score double, n_toxic_sentences bigint")
    predicted = (F.col("verdict.score") >= threshold).cast("int").alias("predicted")
    scored = docs.select(F.struct(*keep).alias("row"), result.alias("verdict"))
    return scored.select(
        "row.*", "verdict.score", predicted, "verdict.n_toxic_sentences"
    )


def _train_with_hard_negatives(
    sentences: Sentences, is_toxic: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Train the SVM over several passes, mining additional hard negatives between passes."""
    kernel, span = config.kernel, config.span
    sample = LabelledSentences(
        sentences,
        is_toxic,
        kernel.order,
        span,
        config.n_landmarks // 2,
        config.min_texts,
    )
    release_memory()
    if not (fragments := sample.insult_fragments):
        log_odds = np.log((is_toxic.sum() + 0.01) / ((~is_toxic).sum() + 1))
        return ToxicityModel(kernel, span, [], np.zeros(0), -1.0, 0.0, log_odds)
    positives, negatives = sample.draw(config.sentences_per_class)
    positives += sample.disguised(negatives, config.n_disguises)

    for passes_left in reversed(range(config.passes)):
        release_memory()
        landmarks = Landmarks(kernel, fragments)
        coefficients, bias = _fit_svm(landmarks, positives, negatives, config.penalty)
        word_scores = landmarks.expansion(
            sentences.codes, sentences.word_ends, coefficients
        )
        margins = bias + sentences.largest_sums(word_scores, span)
        if passes_left:
            attributions = sample.blame(word_scores, margins)
            negatives = list(
                dict.fromkeys(
                    negatives
                    + sample.suspects(attributions, config.sentences_per_class // 2)
                )
            )
            n_new = config.n_landmarks // 2 // (config.passes - 1)
            fragments = fragments + sample.misleading_fragments(
                attributions, config.sentences_per_class, fragments, n_new
            )
    platt_params = fit_platt(_aggregate_margins(sentences, margins), is_toxic)
    return ToxicityModel(kernel, span, fragments, coefficients, bias, *platt_params)


def _fit_svm(
    landmarks: Landmarks, positives: list[str], negatives: list[str], penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the SVM and return the per-landmark coefficients and the bias."""
    examples = Sentences.of(pa.array(positives + negatives, pa.string()))
    whitening = landmarks.whitening()
    features = (
        landmarks.similarities(examples.codes, np.flatnonzero(examples.codes == BREAK))
        @ whitening
    )
    weights, bias = fit_svm(features, examples.owners < len(positives), penalty)
    return whitening @ weights, bias


def _aggregate_margins(sentences: Sentences, margins: np.ndarray) -> np.ndarray:
    """Return each text's maximum margin plus a small boost per toxic sentence. Non-toxic sentences never lower it."""
    max_margins = np.full(sentences.n_texts, -1.0)
    np.maximum.at(max_margins, sentences.owners, np.minimum(margins, 1))
    return (
        max_margins
        + np.log1p(
            np.bincount(sentences.owners, np.clip(margins, 0, 1), sentences.n_texts)
        )
        / 2
    )
