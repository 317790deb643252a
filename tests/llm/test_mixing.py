"""Test raking against a closed form, a reference implementation and its targets, and sampling against its rates."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from swarmlens.llm import corpus, mixing
from swarmlens.llm.mixing import (
    STANDARD_VOCABULARY,
    Margin,
    sample_mixture,
    fit_mixture,
    mix_documents,
)
from swarmlens.llm.queries import raked_mixture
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

CELLS_SCHEMA = "doc_id bigint, source string, lang string, n_tokens bigint"
TARGET_SHARES = {
    "source": {"web": 0.5, "books": 0.3, "code": 0.2},
    "lang": {"aa": 0.6, "bb": 0.4},
    "topic": {"0": 0.2, "1": 0.3, "2": 0.5},
}


def totals(cells, key_func):
    sums = Counter()
    for cell, tokens in cells.items():
        sums[key_func(cell)] += tokens
    return sums


def smoothed_shares(available_tokens, budget):
    """Split the budget in proportion to ``tokens ** 0.7``, capping small categories and redistributing the excess."""
    targets, remaining = {}, dict(available_tokens)
    for category in sorted(available_tokens, key=available_tokens.get):
        share = available_tokens[category] ** 0.7 / sum(
            tokens**0.7 for tokens in remaining.values()
        )
        targets[category] = min(
            remaining.pop(category), share * (budget - sum(targets.values()))
        )
    return targets


def reference_sampling_rates(cells, n_sweeps):
    """Compute the sampling rate of each ``source, lang, topic`` cell under the standard margins."""
    budget = sum(cells.values()) / 2
    key_funcs = (lambda cell: cell[0], lambda cell: cell[1], lambda cell: cell[1:])
    source_totals, lang_totals, topic_totals = (
        totals(cells, key_func) for key_func in key_funcs
    )
    targets = [
        smoothed_shares(source_totals, budget),
        smoothed_shares(lang_totals, budget),
        {},
    ]
    for lang, lang_budget in targets[1].items():
        targets[2] |= smoothed_shares(
            {key: tokens for key, tokens in topic_totals.items() if key[0] == lang},
            lang_budget,
        )
    rates = dict.fromkeys(cells, 0.5)
    for key_func, target in [*zip(key_funcs, targets)] * n_sweeps:
        current_totals = totals(
            {cell: tokens * min(rates[cell], 1) for cell, tokens in cells.items()},
            key_func,
        )
        rates = {
            cell: rate * target[key_func(cell)] / current_totals[key_func(cell)]
            for cell, rate in rates.items()
        }
    return {cell: min(rate, 1) for cell, rate in rates.items()}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where source and language are correlated and one source has most of the rows."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' ELSE 'code' END AS source",
        "if(id % 7 < if(id % 10 < 7, 6, 3), 'aa', 'bb') AS lang",
        "id % 3 AS topic",
        "10 + id % 101 AS n_tokens",
    )


def test_raking_preserves_odds_ratio_of_2x2_table(spark):
    cells_df = make_dataframe(
        spark,
        CELLS_SCHEMA,
        [
            (0, "s", "a", 400),
            (1, "s", "b", 100),
            (2, "t", "a", 200),
            (3, "t", "b", 300),
        ],
    )
    margins = [Margin("source", {"s": 0.5, "t": 0.5}), Margin("lang", {"a": 0.5})]
    sampled_df = sample_mixture(
        cells_df, fit_mixture(cells_df, margins, budget_share=0.2)
    )
    diagonal = 100 * math.sqrt(6) / (1 + math.sqrt(6))
    expected = [diagonal, 100 - diagonal, 100 - diagonal, diagonal]
    assert [
        tokens for _, tokens in rows(sampled_df.selectExpr("doc_id", "rate * n_tokens"))
    ] == pytest.approx(expected)


@pytest.mark.parametrize("budget_share, max_copies", [(0.45, 1), (1.5, 4)])
def test_sample_meets_all_margins_within_max_copies(skewed, budget_share, max_copies):
    margins = [Margin(column, shares) for column, shares in TARGET_SHARES.items()]
    mixture = fit_mixture(
        skewed, margins, budget_share=budget_share, max_copies=max_copies
    )
    sampled_df = sample_mixture(skewed, mixture)
    budget = budget_share * skewed.agg(F.sum("n_tokens")).first()[0]
    assert mixture.gap < 1e-6 and sampled_df.selectExpr(
        "max(rate)", "max(copies)"
    ).first() == (max_copies, max_copies)
    for column, shares in TARGET_SHARES.items():
        totals_df = sampled_df.groupBy(column).agg(
            F.expr("sum(rate * n_tokens)"), F.expr("sum(copies * n_tokens)")
        )
        for value, expected, actual in totals_df.collect():
            assert expected / budget == pytest.approx(shares[str(value)], abs=1e-6)
            assert actual / budget == pytest.approx(shares[str(value)], abs=0.015)
    assert sampled_df.exceptAll(
        sample_mixture(skewed.repartition(3), mixture)
    ).isEmpty()


def test_scarce_category_is_fully_sampled_and_small_categories_are_pooled(spark):
    cells_df = make_dataframe(
        spark,
        CELLS_SCHEMA,
        [
            (0, "big", "a", 980),
            (1, "rare", "a", 10),
            (2, None, "a", 10),
            (3, "big", "a", None),
        ],
    )
    explicit_mixture = fit_mixture(
        cells_df, [Margin("source", {"big": 0.4, "rare": 0.4, "absent": 0.2})]
    )
    assert [
        row[4] for row in rows(sample_mixture(cells_df, explicit_mixture))
    ] == pytest.approx([0.5, 1, 0, 0.5])
    uniform_mixture = fit_mixture(
        cells_df, [Margin("source", exponent=0, max_values=1)], budget_share=0.02
    )
    assert [
        row[4] for row in rows(sample_mixture(cells_df, uniform_mixture))
    ] == pytest.approx([1 / 98, 0.5, 0.5, 1 / 98])


def test_high_cardinality_margin_has_one_target_per_source(spark):
    cells_df = spark.range(1000).selectExpr(
        "id AS doc_id", "string(id) AS source", "if(id = 0, 999, 2) AS n_tokens"
    )
    rates = dict(
        rows(
            sample_mixture(cells_df, fit_mixture(cells_df, [Margin("source")])).select(
                "doc_id", "rate"
            )
        )
    )
    scale = 0.5 * 2997 / (999**0.7 + 999 * 2**0.7)
    assert list(rates.values()) == pytest.approx(
        [scale * 999**-0.3, *[scale * 2**-0.3] * 999]
    )


def test_distributed_raking_matches_in_memory_raking(spark, monkeypatch):
    cells = [
        ("s", "a", 900),
        ("s", "b", 100),
        ("", "a", 200),
        ("", None, 300),
        (None, "b", 2),
        ("t", "a", None),
    ]
    cells_df = make_dataframe(
        spark, CELLS_SCHEMA, [(doc_id, *cell) for doc_id, cell in enumerate(cells)]
    )

    def compute_gap_and_rates():
        mixture = fit_mixture(
            cells_df,
            [Margin("source"), Margin("lang", {"a": 0.6, "absent": 0.1})],
            tolerance=0.1,
        )
        return [
            mixture.gap,
            *(row[4] for row in rows(sample_mixture(cells_df, mixture))),
        ]

    in_memory_result = compute_gap_and_rates()
    monkeypatch.setattr(mixing, "IN_MEMORY_BYTES", 0)
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 0)
    assert compute_gap_and_rates() == pytest.approx(in_memory_result, rel=1e-9)


@pytest.mark.parametrize("in_memory_bytes", [mixing.IN_MEMORY_BYTES, 0])
def test_raking_converges_to_reference_rates_or_raises(
    spark, monkeypatch, in_memory_bytes
):
    monkeypatch.setattr(mixing, "IN_MEMORY_BYTES", in_memory_bytes)
    topic_tokens = {
        ("a", "x"): 900,
        ("a", "y"): 2,
        ("a", None): 200,
        (None, "x"): 100,
        (None, "z"): 300,
    }
    cells = {
        (source, *key): scale * n + 9
        for source, scale in (("s", 5), ("t", 1))
        for key, n in topic_tokens.items()
    }
    schema = "source string, lang string, topic string, n_tokens bigint"
    cells_df = make_dataframe(spark, schema, [(*cell, n) for cell, n in cells.items()])
    cells_df = with_clashing_columns(cells_df, but=cells_df.columns)
    rates_df = fit_mixture(cells_df, mixing.STANDARD_MARGINS, tolerance=1e-5).with_rate(
        cells_df
    )
    expected = reference_sampling_rates(cells, 100)
    budget = sum(cells.values()) / 2
    assert (
        sum(
            abs(row.rate - expected[row[:3]]) * row.n_tokens
            for row in rates_df.collect()
        )
        < 1e-5 * budget
    )
    assert sorted(rates_df.columns) == sorted(cells_df.columns)
    with pytest.raises(RuntimeError, match="still moved"):
        fit_mixture(cells_df, [Margin("source")], max_sweeps=1)


@needs_vocabularies
def test_synthetic_topics_are_recovered_and_meet_targets(spark):
    rng = random.Random(2)
    topic_words = [words(rng, 150, lang) for lang in ("bb", "cc", "dd")] + [
        [f"{word}xy" for word in words(rng, 150)]
    ]
    true_topics = [0] * 500 + [1] * 250 + [2] * 150 + [3] * 100
    texts = [
        " ".join(
            rng.sample(words(rng, 120) + rng.choices(topic_words[topic], k=30), 150)
        )
        for topic in true_topics
    ]
    uniform_margins = [Margin("topic", exponent=0)]
    results = mix_documents(
        documents(spark, texts), uniform_margins, n_topics=4, budget_share=0.3
    ).collect()
    assert sum(row.topic == f"topic{true_topics[row.doc_id]}" for row in results) >= 990
    tokens_by_topic = totals(
        {row.doc_id: row.rate * row.n_tokens for row in results},
        true_topics.__getitem__,
    )
    assert [
        tokens / tokens_by_topic.total() for tokens in tokens_by_topic.values()
    ] == pytest.approx([0.25] * 4, abs=0.01)


@needs_vocabularies
def test_sample_dataset_token_counts_and_rates_match_reference(spark):
    folder = require_sample_folder("sf0.01")
    encode = get_reference_encoder(Vocabulary.load(STANDARD_VOCABULARY))
    docs = rows(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    )
    results = sorted(raked_mixture(spark, folder).collect())
    assert [row.n_tokens for row in results] == [
        len(encode(text)) for _, text in docs
    ] and results[0].gap < 1e-6
    rates = reference_sampling_rates(
        totals({row: row.n_tokens for row in results}, lambda row: row[1:4]), 3000
    )
    assert [row.rate for row in results] == pytest.approx(
        [rates[row[1:4]] for row in results], abs=2e-3
    )


def test_conflicting_targets_are_reported_as_gap(spark):
    cells_df = make_dataframe(
        spark, CELLS_SCHEMA, [(0, "s", "a", 100), (1, "t", "b", 100)]
    )
    mixture = fit_mixture(
        cells_df, [Margin("source", {"s": 0.8}), Margin("lang", {"a": 0.3})]
    )
    assert mixture.gap == pytest.approx(0.5)
    with pytest.raises(ValueError, match="add up"):
        Margin("source", {"s": 0.8, "t": 0.8})


@needs_vocabularies
def test_edge_case_documents_get_sampling_rates(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *(generate_prose(rng, 30) for _ in range(200))]
    records = [
        (n, text, rng.choice(["aa", "bb", None]), rng.choice(["web", "", None]), None)
        for n, text in enumerate(texts)
    ]
    records += [(None, "garden garden parties", None, None, None)] * 2 + [
        (300, "A Garden, a garden of roses", "aa", "web", 0)
    ]
    results = rows(
        mix_documents(
            with_clashing_columns(make_dataframe(spark, DOCUMENTS_SCHEMA, records))
        )
    )
    assert (
        len(results) == len(records)
        and results[0] == results[1]
        and results[0][3] == results[-1][3]
    )
    encode = get_reference_encoder(Vocabulary.load(STANDARD_VOCABULARY))
    assert [row[4] for row in results[2:12]] == [
        len(encode(text or "")) for text in EDGE_CASE_TEXTS
    ]
    assert [row[3] for row in results[2:5]] == [None] * 3
    assert all(0 <= rate <= 1 and copies in (0, 1) for *_, rate, copies, _ in results)


@needs_vocabularies
def test_empty_input_and_zero_tokens(spark):
    assert mix_documents(documents(spark, [])).collect() == []
    assert mix_documents(documents(spark, [None])).first().rate == pytest.approx(0.5)
