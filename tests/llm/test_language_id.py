"""Test language identification: error-correcting output codes, decoding, and accuracy on unseen text."""

import math
import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from swarmlens.llm import language_id
from swarmlens.llm.language_id import (
    build_codebook,
    fit_language_model,
    identify_language,
)
from swarmlens.llm.queries import language_predictions
from tests.llm.made_up_text import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.made_up import make_dataframe
from tests.support import get_final_plan, rows, require_sample_folder


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    examples = [
        (generate_prose(rng, 60, lang), lang)
        for lang, count in zip(SYLLABLES, (400, 30, 30, 10))
        for _ in range(count)
    ]
    examples += [(None, "aa"), ("123", "bb"), (generate_prose(rng, 60), None)]
    train_df = make_dataframe(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, lang, None, None)
            for doc_id, (text, lang) in enumerate(examples)
        ],
    )
    return fit_language_model(with_clashing_columns(train_df), rows_per_language=100)


def reference_prediction(model, text):
    """Return the lowest-loss language and its score, hashing one n-gram at a time."""
    buckets = []
    for word in text.lower().split():
        padded = f" {''.join(filter(str.isalpha, word))} "
        ngrams = (
            padded[start : start + size]
            for size in range(1, 5)
            for start in range(len(padded) - size + 1)
        )
        for ngram in filter(str.strip, ngrams):
            hash_value = 0
            for char in ngram:
                hash_value = (hash_value + ord(char)) * 0x9E3779B97F4A7C15 % 2**64
                hash_value ^= hash_value >> 32
            buckets.append(hash_value >> 47)
    margins = (
        model.weights[:, buckets].sum(axis=1, dtype=float)
        * math.sqrt(min(len(buckets), 200))
        / len(buckets)
    )
    losses = (
        model.reliability * np.exp(np.clip(-model.codewords * margins, -30, 30))
    ).sum(axis=1)
    return model.languages[losses.argmin()], pytest.approx(
        1 / losses.min() / (1 / losses).sum(), abs=1e-9
    )


@pytest.mark.parametrize("chars_at_once", [5, 2**16])
def test_predictions_match_reference_across_chunk_boundaries(
    model, monkeypatch, chars_at_once
):
    monkeypatch.setattr(language_id, "_CHARS_AT_ONCE", chars_at_once)
    rng = random.Random(5)
    long_word = (
        "".join(generate_prose(rng, 25, lang) for lang in ("bb", "cc"))
        .replace(" ", "")
        .replace("\n", "")
    )
    texts = [
        "en",
        "12 te, 3",
        *(f"{'a' * offset} {long_word}" for offset in range(6)),
        generate_prose(rng, 3) + generate_prose(rng, 3, "dd"),
    ]
    assert list(zip(*model.predict(pa.array(texts)).values())) == [
        reference_prediction(model, text) for text in texts
    ]


def test_ties_resolve_to_first_language(model):
    uniform_model = replace(
        model,
        weights=0 * model.weights,
        reliability=np.full(model.codewords.shape, 0.125),
    )
    assert list(zip(*uniform_model.predict(pa.array(["кало"])).values())) == [
        ("aa", 0.25)
    ]


def test_learns_language_whose_only_document_exceeds_char_limit(spark):
    rng = random.Random(6)
    docs_df = documents(spark, [generate_prose(rng, 100)]).union(
        documents(spark, [generate_prose(rng, 5000, "bb")], "bb")
    )
    fitted_model = fit_language_model(docs_df, chars_per_language=2000)
    assert list(
        fitted_model.predict(
            pa.array([generate_prose(rng, 20, lang) for lang in ("aa", "bb")])
        )["lang_pred"]
    ) == ["aa", "bb"]


@pytest.mark.parametrize(
    "n_languages, least_distance", [(2, 1), (4, 4), (6, 16), (7, 13), (60, 17)]
)
def test_codebook_meets_min_hamming_distance_with_no_constant_bits(
    n_languages, least_distance
):
    codebook = build_codebook(n_languages, np.random.default_rng(0))
    assert min((a != b).sum() for a, b in combinations(codebook, 2)) >= least_distance
    assert (np.abs(codebook.sum(axis=0)) < n_languages).all()


def test_identifies_short_unseen_texts_and_flags_mixed_text_as_ambiguous(spark, model):
    rng = random.Random(2)
    languages = list(SYLLABLES) * 25
    texts = [
        *(generate_prose(rng, 10, lang).upper() for lang in languages),
        generate_prose(rng, 500, "bb") + generate_prose(rng, 540, "cc"),
    ]
    predictions_df = identify_language(
        documents(spark, texts, lang="misleading"), model
    )
    *monolingual_rows, mixed_row = rows(predictions_df)
    assert [(lang, ambiguous) for _, lang, _, ambiguous in monolingual_rows] == [
        (lang, False) for lang in languages
    ]
    assert mixed_row[1] in ("bb", "cc") and mixed_row[3]
    assert "Exchange" not in get_final_plan(predictions_df)


def test_decoding_corrects_single_classifier_error(model):
    texts = pa.array([generate_prose(random.Random(3), 40, lang) for lang in SYLLABLES])
    for bit in range(len(model.weights)):
        weights = model.weights.copy()
        weights[bit] *= -0.5
        assert list(
            replace(model, weights=weights).predict(texts)["lang_pred"]
        ) == list(SYLLABLES)


def test_handles_edge_cases_and_long_text_with_misleading_prefix(spark, model):
    rng = random.Random(4)
    docs = [
        (None, "кало"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_prose(rng, 2000) + generate_prose(rng, 100_000, "dd")),
        (None, "кало"),
    ]
    predictions = rows(
        identify_language(with_clashing_columns(documents(spark, docs)), model)
    )
    assert [
        (doc_id, score) for doc_id, lang, score, _ in predictions if lang == "und"
    ] == [(0, 0), (1, 0), (2, 0), (5, 0)]
    assert [lang for doc_id, lang, _, _ in predictions if doc_id in (None, 50)] == [
        "dd"
    ] * 3
    assert all(0 <= score <= 1 for _, _, score, _ in predictions)


def test_handles_zero_one_or_too_many_languages_and_empty_input(spark, model):
    docs_df = documents(spark, ["some text"])
    assert rows(identify_language(docs_df, fit_language_model(docs_df.limit(0)))) == [
        (0, "und", 0.0, True)
    ]
    assert rows(identify_language(docs_df, fit_language_model(docs_df))) == [
        (0, "aa", 1.0, False)
    ]
    with pytest.raises(ValueError, match="more than 1 labels"):
        fit_language_model(
            docs_df.union(documents(spark, ["more"], "bb")), max_languages=1
        )
    assert rows(identify_language(docs_df.limit(0), model)) == []


def test_held_out_accuracy_on_sample_dataset(spark):
    folder = require_sample_folder("sf0.01")
    predictions_df = language_predictions(spark, folder).join(
        spark.read.parquet(f"{folder}/documents.parquet"), "doc_id"
    )
    assert (
        np.mean(rows(predictions_df.filter("held_out").selectExpr("lang = lang_pred")))
        > 0.98
    )
