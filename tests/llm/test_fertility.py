"""Test quality rules against reference implementations, whole-text tokenization and labelled documents."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from swarmlens.llm import text_tokens, vocabularies
from swarmlens.llm.fertility import (
    RULES,
    STANDARD_VOCABULARIES,
    QualityRule,
    evaluate_quality,
    measure_fertility,
)
from swarmlens.llm.queries import tokenizer_fertility
from swarmlens.llm.text_tokens import Tokenizer
from swarmlens.llm.vocabularies import Vocabulary
from tests.llm.made_up_text import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    needs_vocabularies,
    generate_prose,
    get_reference_encoder,
    with_clashing_columns,
    words,
)
from tests.made_up import make_dataframe
from tests.support import rows, require_sample_folder

pytestmark = needs_vocabularies


def reference_statistics(text):
    text = text or ""
    doc_words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    ngram_counts = Counter(
        tuple(doc_words[start : start + 5]) for start in range(len(doc_words) - 4)
    )
    repeat_starts = [
        start
        for start in range(len(doc_words))
        if ngram_counts[tuple(doc_words[start : start + 5])] > 1
    ]
    n_repeated_words = len(
        {start + offset for start in repeat_starts for offset in range(5)}
    )
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(
            bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        n_repeated_words,
        len(doc_words) < 10 or 100 * n_repeated_words > 20 * len(doc_words),
    )


def test_statistics_and_basic_rule_match_reference_on_edge_cases(spark):
    filler = [f"w{i}" for i in range(40)]
    text_at_limit, text_over_limit = (
        " ".join([*"abcde", *filler[:count], *"abcde"]) for count in (40, 39)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        text_at_limit,
        text_over_limit,
        "a # b\n\n \na # b\na # b\r\n \n<$>",
        "a a a a a a",
    ]
    docs = documents(spark, [*enumerate(texts), (3, "one"), (None, "no id")], lang=None)
    results = evaluate_quality(with_clashing_columns(docs))

    expected = [(None, "no id"), *sorted([*enumerate(texts), (3, "one")])]
    assert rows(results.select(results.columns[:7])) == [
        (doc_id, *reference_statistics(text)) for doc_id, text in expected
    ]
    assert (
        reference_statistics(text_at_limit)[-1],
        reference_statistics(text_over_limit)[-1],
    ) == (False, True)
    assert set(rows(results.filter("base_failed").select("kept", "reason"))) == {
        (False, "basic_rule")
    }


@pytest.mark.parametrize("name", STANDARD_VOCABULARIES)
def test_cached_word_encoding_matches_whole_text_encoding(name, monkeypatch):
    monkeypatch.setattr(text_tokens, "_REMEMBERED_PRE_TOKENS", 1000)
    monkeypatch.setattr(vocabularies, "_LONGEST_SAFE_RUN", 12)
    rng = random.Random(1)
    vocabulary = Vocabulary.load(name)
    tokenizer = Tokenizer([vocabulary.encoder().encode])
    reference_encoder = get_reference_encoder(vocabulary)
    fragments = [
        *"     \t\n\r\x1c\x85\xa0\u1680\u2003\u205f\u3000▁.'1éß漢\U0001f30d",
        "the",
        "s",
        "<s>",
        "ing",
    ]
    fragments += ["\x7f", "\x7f\x7f |"]
    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(300)
        ] + ["".join(words(rng, 300))]
        ((text_indices, tokens),) = tokenizer.encode(pa.array(texts))
        assert [tokens[text_indices == i].tolist() for i in range(len(texts))] == list(
            map(reference_encoder, texts)
        )


def test_encodes_million_character_text_without_whitespace():
    tokenizer = Tokenizer(
        [Vocabulary.load(name).encoder().encode for name in STANDARD_VOCABULARIES]
    )
    assert all(
        len(tokens) > 10**5
        for _, tokens in tokenizer.encode(pa.array(["ab" * 600_000]))
    )


def test_metrics_match_whole_text_tokenization_including_whitespace(spark):
    vocabulary = Vocabulary.load("piece_bpe_32k.model")
    model = vocabulary.sentencepiece()
    rng = random.Random(1)
    texts = [
        "".join(words(rng, 3000, "cc")),
        " \t\t\n\n ".join(words(rng, 40)),
        generate_prose(rng, 50, "dd"),
    ]
    results = sorted(measure_fertility(documents(spark, texts), [vocabulary]).collect())
    for text, row in zip(texts, results):
        tokens = model.encode(text)
        probabilities = [count / len(tokens) for count in Counter(tokens).values()]
        assert row.chars_per_token == pytest.approx(len(text) / len(tokens))
        assert row.byte_fallback_share == pytest.approx(
            sum(map(model.is_byte, tokens)) / len(tokens)
        )
        assert row.token_entropy == pytest.approx(
            -sum(p * math.log2(p) for p in probabilities)
        )
    assert [row.script for row in results] == [
        "Latin",
        "Latin",
        "Cyrillic",
    ] and results[1].byte_fallback_share > 0.4


def test_each_metric_rejects_low_quality_text_using_most_specific_band(spark):
    rng = random.Random(3)
    clean_docs = [
        (generate_prose(rng, rng.randint(40, 300), lang), lang)
        for lang in ("aa", "dd")
        for _ in range(500)
    ]
    cases = {
        -1: (" | ".join(words(rng, 90)), "aa"),
        -2: (
            " ".join(word + chr(0x1200 + rng.randrange(60)) for word in words(rng, 60)),
            "aa",
        ),
        -3: (" ".join(f"{rng.getrandbits(40):x}" for _ in range(35)), "aa"),
        -4: (generate_prose(rng, 150), None),
        -5: (
            "Η γρήγορη καφέ αλεπού πηδάει πάνω από τον τεμπέλη σκύλο κάθε πρωί στο δάσος",
            "el",
        ),
    }
    records = [
        (doc_id, text, lang, "web", 0)
        for doc_id, (text, lang) in [*cases.items(), *enumerate(clean_docs)]
    ]
    results = {
        row.doc_id: row
        for row in evaluate_quality(
            make_dataframe(spark, DOCUMENTS_SCHEMA, records)
        ).collect()
    }
    assert [(results[doc_id].reason, results[doc_id].band) for doc_id in cases] == [
        ("low_token_entropy", "language"),
        ("high_byte_fallback_share", "language"),
        ("low_chars_per_token", "language"),
        (None, "script"),
        (None, "fixed"),
    ]
    assert sum(
        results[doc_id].kept for doc_id in range(len(clean_docs))
    ) >= 0.995 * len(clean_docs)


def test_rare_text_length_falls_back_to_nearest_populated_length_bucket(spark):
    rng = random.Random(4)
    # The low-quality texts are synthetic.
    cases = {
        -1: (" | ".join(words(rng, 5000)), "aa"),
        -2: (
            " ".join(f"{rng.getrandbits(40):x} {word}" for word in words(rng, 5000)),
            None,
        ),
        -3: (generate_prose(rng, 20_000), "aa"),
        -4: (generate_prose(rng, 12), "aa"),
    }
    clean_docs = [(generate_prose(rng, 300), "aa") for _ in range(60)]
    records = [
        (doc_id, text, lang, "web", 0)
        for doc_id, (text, lang) in [*cases.items(), *enumerate(clean_docs)]
    ]
    results = {
        row.doc_id: row
        for row in evaluate_quality(
            make_dataframe(spark, DOCUMENTS_SCHEMA, records)
        ).collect()
    }
    assert [(results[doc_id].reason, results[doc_id].band) for doc_id in cases] == [
        ("low_token_entropy", "language"),
        ("low_chars_per_token", "script"),
        (None, "language"),
        (None, "language"),
    ]


def test_band_bounds_are_inclusive(spark):
    docs = documents(spark, [generate_prose(random.Random(5), 40)])
    value = measure_fertility(docs).first().chars_per_token
    for lower_bound, expected_kept in (
        (value, True),
        (math.nextafter(value, 9), False),
    ):
        rule = QualityRule(
            "chars_per_token", 0, 0, latin=(lower_bound, value), other=(0, 0)
        )
        assert evaluate_quality(docs, rules=[rule]).first().kept == expected_kept


def test_quality_filter_matches_quartile_reference_on_sample_dataset(spark):
    folder = require_sample_folder("sf0.01")
    results = {row.doc_id: row for row in tokenizer_fertility(spark, folder).collect()}
    groups = defaultdict(list)
    for row in measure_fertility(
        spark.read.parquet(f"{folder}/documents.parquet"), keep=["doc_id", "lang"]
    ).collect():
        if not results[row.doc_id].base_failed:
            groups[
                row.lang, row.script, math.floor(2 * math.log2(row.n_tokens + 1))
            ].append(row)
    expected = {}
    for group in (group for group in groups.values() if len(group) >= 20):
        passes = True
        for rule in RULES:
            values = np.array([row[rule.metric] for row in group])
            q1, median, q3 = np.percentile(values.round(3), [25, 50, 75])
            margin = 4 * min(median - q1, q3 - median) / 0.6745
            lower_margin, upper_margin = (
                max(margin, fraction * median + rule.slack)
                for fraction in (rule.below, rule.above)
            )
            passes &= (median - lower_margin <= values) & (
                values <= median + upper_margin
            )
        expected |= zip((row.doc_id for row in group), passes)
    assert {doc_id: results[doc_id].kept for doc_id in expected} == expected and len(
        set(expected.values())
    ) == 2


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        Vocabulary.load(STANDARD_VOCABULARIES[0])


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_quality_filter_agrees_with_sample_dataset_labels(spark):
    folder = require_sample_folder("sf0.01")
    results = tokenizer_fertility(spark, folder).join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    )
    confusion_matrix = Counter(
        rows(results.filter("NOT base_failed").select("quality", "kept"))
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 3 * confusion_matrix[0, True]
