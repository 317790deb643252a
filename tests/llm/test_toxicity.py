"""Tests for toxicity scores against a reference dynamic program, and for the classifier on unseen and obfuscated text.

The insults are synthetic, except in the final test, which uses those from the sample data.
"""

import math
import random
import re
from collections import Counter
from dataclasses import replace
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from swarmlens.llm import subsequence_kernel
from swarmlens.llm.corpus import held_out
from swarmlens.llm.queries import toxicity_scores
from swarmlens.llm.sentences import BREAK, Sentences
from swarmlens.llm.subsequence_kernel import Landmarks, SubsequenceKernel
from swarmlens.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity
from tests.brute_force import area_under_curve
from tests.llm.made_up_text import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
    words,
)
from tests.made_up import make_dataframe
from tests.support import get_final_plan, rows, require_sample_folder

SYNTHETIC_INSULTS = ("blorgface", "snivelpug", "grumbix", "zub")
SAMPLE_INSULTS = (
    "clown disgusting idiot loser moron pathetic scum stupid trash worthless".split()
)


def reference_occurrence_weights(kernel, subsequence, text):
    """Return the total weight of the occurrences of ``subsequence`` ending at each position of ``text``."""
    weights = [float(char == subsequence[0]) for char in text]
    decays = [kernel.space_decay if char == " " else kernel.decay for char in text]
    for target_char in subsequence[1:]:
        weights = [
            (
                sum(
                    weights[prev] * math.prod(decays[prev + 1 : pos])
                    for prev in range(max(pos - kernel.max_gap - 1, 0), pos)
                )
                if char == target_char
                else 0.0
            )
            for pos, char in enumerate(text)
        ]
    return np.array(weights)


def reference_kernel(kernel, landmark, text):
    """Return kernel contributions by end position, for a landmark of at most ``kernel.order + 1`` characters."""
    deletions = {landmark[:pos] + landmark[pos + 1 :] for pos in range(len(landmark))}
    subsequences = deletions if len(landmark) > kernel.order else {landmark}
    weights = {
        subseq: reference_occurrence_weights(kernel, subseq, landmark).sum()
        for subseq in subsequences
    }
    products = sum(
        weight * reference_occurrence_weights(kernel, subseq, text)
        for subseq, weight in weights.items()
    )
    return products / math.hypot(*weights.values())


def reference_score(model, text):
    margins = []
    for raw_sentence in re.split(r"[.!?]\s", (text or "").lower()):
        if tokens := re.findall(
            r"[^\W_]+", re.sub(r"(.)\1{2,}", r"\1\1", raw_sentence)
        ):
            sentence = f" {' '.join(tokens)} "
            contributions = model.coefficients @ [
                reference_kernel(model.kernel, landmark, sentence)
                for landmark in model.landmarks
            ]
            prefix_sums = np.cumsum(contributions)[
                [pos for pos, char in enumerate(sentence) if char == " "]
            ]
            span = min(model.span, len(tokens))
            margins.append(model.bias + max(prefix_sums[span:] - prefix_sums[:-span]))
    raw_score = (
        np.clip(max(margins, default=-1), -1, 1)
        + math.log1p(np.clip(margins, 0, 1).sum()) / 2
    )
    return 1 / (1 + math.exp(-model.slope * raw_score - model.intercept))


def make_obfuscators(rng):
    """Return word obfuscation functions, keyed by name."""

    def insert_char(word, char=None):
        pos = rng.randrange(1, len(word))
        return word[:pos] + (char or rng.choice(ascii_lowercase)) + word[pos:]

    def repeat_char(word):
        pos = rng.randrange(len(word))
        return word[:pos] + word[pos] * 4 + word[pos:]

    return {
        "capitals": str.upper,
        "space": lambda word: insert_char(word, " "),
        "one letter": insert_char,
        "two letters": lambda word: insert_char(insert_char(word)),
        "stretched": repeat_char,
        "hyphen": "you-{}".format,
        "commas": "well,{},really".format,
        "dots": ".".join,
        "after dashes": lambda word: "-" * rng.randrange(30, 70) + word,
    }


def insert_insult(rng, text, insult):
    tokens = text.split(" ")
    tokens.insert(rng.randrange(len(tokens) + 1), insult)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    sentences = [
        words(rng, 8) + [rng.choice(SYNTHETIC_INSULTS)] * (doc_id % 5 == 0)
        for doc_id in range(1000)
    ]
    texts = [" ".join(rng.sample(sentence, len(sentence))) for sentence in sentences]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(1000)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (1000, 1),
    ]
    return fit_toxicity(
        with_clashing_columns(documents(spark, [*texts, None])),
        with_clashing_columns(make_dataframe(spark, LABELS_SCHEMA, labels)),
    )


def test_sentences_keep_only_words_and_split_on_terminal_punctuation():
    sentences = Sentences.of(
        pa.array(["", "W.o-ooor*d!  Né\nnext", "...", "\U0001d4b6 2.5? x"])
    )
    assert sentences.text() == " w o oor d \n né next \n \U0001d4b6 2 5 \n x \n"
    assert sentences.owners.tolist() == [1, 1, 3, 3] and sentences.around(
        np.array([3, 4]), 3
    ) == ["o oor d", "né next"]


def test_kernel_matches_reference_and_whitened_features_reconstruct_it(monkeypatch):
    monkeypatch.setattr(subsequence_kernel, "_STARTS_AT_ONCE", 7)
    kernel = SubsequenceKernel()
    landmark_texts = ["banana", "bananas", " banana", "éclair ", "an a ba"]
    texts = [
        "a ban1ana s",
        "b a n a n a",
        "bananananas",
        "un éc-lair",
        "an a ban",
        "zzz",
    ]
    landmarks = Landmarks(kernel, landmark_texts)
    sentences = Sentences.of(pa.array(texts))
    similarities = landmarks.similarities(
        sentences.codes, np.flatnonzero(sentences.codes == BREAK)
    )
    expected = [
        [reference_kernel(kernel, landmark, line).sum() for landmark in landmark_texts]
        for line in sentences.text().splitlines()
    ]
    np.testing.assert_allclose(similarities, expected, rtol=1e-6)
    kernel_matrix = np.array(
        [
            [
                reference_kernel(kernel, landmark, other).sum()
                for landmark in landmark_texts
            ]
            for other in landmark_texts
        ]
    )
    landmark_features = (
        kernel_matrix / np.diag(kernel_matrix)[:, None] @ landmarks.whitening()
    )
    np.testing.assert_allclose(
        similarities @ landmarks.whitening() @ landmark_features.T,
        similarities,
        atol=1e-5,
    )


def test_scores_match_reference_implementation(spark, model):
    rng = random.Random(6)
    obfuscated = [
        "gxrxuxmbx",
        "blo rxxgxfa. Sxnxixvxexl",
        "z uxxb",
        "gruuuumbix zub! zub",
        "",
    ]
    texts = [
        *EDGE_CASE_TEXTS[:7],
        *(
            insert_insult(rng, " ".join(words(rng, 16)), insult)
            for insult in obfuscated
        ),
    ]
    scores = [row[1] for row in rows(score_toxicity(documents(spark, texts), model))]
    assert (
        scores
        == pytest.approx([reference_score(model, text) for text in texts], abs=1e-8)
        and len(set(scores)) > 4
    )


def test_detects_insults_with_gaps_and_inserted_characters(spark, model):
    rng = random.Random(2)
    obfuscated = [
        obfuscate(insult)
        for obfuscate in make_obfuscators(rng).values()
        for insult in SYNTHETIC_INSULTS
    ]
    obfuscated += [
        "gr um b ix",
        "blo rg\tfa ce",
        "sni vel\npug",
        "gru - mb - ix",
        "g r u m b i x",
        "katagrumbixta",
    ]
    texts = [
        insert_insult(rng, generate_prose(rng, 60), insult)
        for insult in [*obfuscated, *[""] * 200, "face", "crumb"]
    ]
    scored_df = score_toxicity(documents(spark, texts), model)
    assert rows(scored_df.filter("predicted = 1").select("doc_id")) == [
        (doc_id,) for doc_id in range(len(obfuscated))
    ]
    assert "Exchange" not in get_final_plan(scored_df)


def test_score_is_independent_of_insult_position_in_long_token_or_sentence(model):
    for left_pad, right_pad in (("-", "-"), ("01", "01"), ("0 ", " 0")):
        texts = [
            f"{left_pad * count}gxrumbxix{right_pad * 20}" for count in range(20, 120)
        ]
        assert len(set(model.scorer()(pa.array(texts))["score"])) == 1


def test_handles_edge_cases_and_detects_insult_at_end_of_long_text(spark, model):
    long_text = " ".join(words(random.Random(3), 100_000))
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, "kata gru", "mbix kata"]),
        (50, f"{long_text} snivelpug"),
    ]
    docs += [(None, "grumbix")] * 2
    scored_rows = rows(
        score_toxicity(with_clashing_columns(documents(spark, docs)).coalesce(1), model)
    )
    assert [doc_id for doc_id, _, predicted, _ in scored_rows if predicted] == [
        None,
        None,
        50,
    ]
    assert len(scored_rows) == len(docs) and all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted, _ in scored_rows
    )


def test_score_equal_to_threshold_is_toxic(spark, model):
    constant_model = replace(model, slope=0.0, intercept=math.log(0.3 / 0.7))
    assert score_toxicity(documents(spark, ["kata"]), constant_model).first()[1:3] == (
        0.3,
        1,
    )


@pytest.mark.parametrize(
    "training", [TrainingConfig(), TrainingConfig(n_landmarks=12, passes=1)]
)
def test_learns_cooccurring_and_rare_language_insults(spark, training):
    rng = random.Random(4)
    *common_insults, rare_insult = (
        "".join(rng.choices(ascii_lowercase, k=9)) for _ in range(13)
    )
    toxic = [
        " ".join(f"{generate_prose(rng, 6)}{insult}." for insult in common_insults)
        for _ in range(200)
    ]
    toxic += [
        " ".join(f"{generate_prose(rng, 6, 'bb')}{rare_insult}." for _ in range(12))
        for _ in range(3)
    ]
    non_toxic = [
        generate_prose(rng, 80, lang) for lang in ("aa", "bb") for _ in range(300)
    ]
    labels_df = make_dataframe(
        spark,
        LABELS_SCHEMA,
        [
            (doc_id, int(doc_id < len(toxic)))
            for doc_id in range(len(toxic + non_toxic))
        ],
    )
    model = fit_toxicity(documents(spark, toxic + non_toxic), labels_df, training)
    scored_df = score_toxicity(
        documents(
            spark, [f"{generate_prose(rng, 6)}{word}" for word in [*common_insults, ""]]
        ),
        model,
    )
    assert [row[3] for row in rows(scored_df)] == [1] * len(common_insults) + [0]
    assert training.passes == 1 or rare_insult[:6] in model.landmarks


def test_benign_words_in_toxic_near_duplicates_are_not_learned_as_insults(spark):
    rng = random.Random(8)
    duplicated_text = f"{generate_prose(rng, 5)}daffodil {generate_prose(rng, 20)}grumbix {generate_prose(rng, 20)}"
    toxic = [
        f"{generate_prose(rng, 20)}you are a grumbix. {generate_prose(rng, 20)}"
        for _ in range(40)
    ]
    toxic += [f"{duplicated_text} {i}" for i in range(40)]
    texts = toxic + [
        f"{generate_prose(rng, 20)}you are a {generate_prose(rng, 20)}"
        for _ in range(200)
    ]
    labels_df = make_dataframe(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts))],
    )
    scorer = fit_toxicity(documents(spark, texts), labels_df).scorer()
    assert scorer(pa.array(["kata grumbix", "kata daffodil"]))[
        "n_toxic_sentences"
    ].tolist() == [1, 0]


@pytest.mark.parametrize("labels, predicted", [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_scores_are_constant_when_a_class_is_missing(spark, labels, predicted):
    docs_df = documents(spark, ["some text", "other words", None])
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, make_dataframe(spark, LABELS_SCHEMA, labels))
    )
    assert [row[1] for row in set(rows(scored_df.drop("doc_id")))] == [predicted]


@pytest.mark.parametrize("texts", [["grumbix", "..."], ["...", "kata"], ["a", "b"]])
def test_fits_with_one_edge_case_example_per_class(spark, texts):
    docs_df = documents(spark, texts)
    scored_df = score_toxicity(
        docs_df,
        fit_toxicity(docs_df, make_dataframe(spark, LABELS_SCHEMA, [(0, 1), (1, 0)])),
    )
    toxic_score, non_toxic_score = (row[1] for row in rows(scored_df))
    assert 1 >= toxic_score >= non_toxic_score >= 0


def test_empty_input_returns_no_rows(spark, model):
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_classifies_held_out_sample_documents_and_obfuscated_insults(spark, tmp_path):
    folder = require_sample_folder("sf0.1")
    rng = random.Random(7)
    docs_df, labels_df = (
        spark.read.parquet(f"{folder}/{name}.parquet")
        for name in ("documents", "labels")
    )
    non_toxic_docs = (
        docs_df.join(labels_df.filter(held_out()).filter("toxic = 0"), "doc_id")
        .orderBy("doc_id")
        .head(200)
    )
    obfuscators = make_obfuscators(rng)
    adversarial_examples = [
        (name, insert_insult(rng, row.text, obfuscate(insult)))
        for name, obfuscate in obfuscators.items()
        for row, insult in zip(non_toxic_docs, SAMPLE_INSULTS * 20)
    ]
    adversarial_df = documents(
        spark, [(-1 - i, text) for i, (_, text) in enumerate(adversarial_examples)]
    )
    docs_df.union(adversarial_df).write.parquet(f"{tmp_path}/documents.parquet")
    # Flip the held-out labels to expose any leakage into training.
    flipped_labels_df = labels_df.withColumn(
        "toxic", (held_out() != labels_df.toxic.cast("boolean")).cast("int")
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    scored_rows = (
        toxicity_scores(spark, tmp_path).join(labels_df, "doc_id", "left").collect()
    )
    toxic_scores, non_toxic_scores = (
        [row.score for row in scored_rows if row.held_out and row.toxic == label]
        for label in (1, 0)
    )
    assert area_under_curve(toxic_scores, non_toxic_scores) > 0.95
    assert (
        np.mean(np.array(toxic_scores) >= 0.3) > 0.93
        and np.mean(np.array(non_toxic_scores) >= 0.3) < 0.03
    )
    false_negatives = Counter(
        adversarial_examples[-1 - row.doc_id][0]
        for row in scored_rows
        if row.doc_id < 0 and not row.predicted
    )
    assert all(
        count <= 0.1 * len(non_toxic_docs) for count in false_negatives.values()
    ), false_negatives
