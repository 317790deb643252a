"""Test phrase and proximity search against a sliding-window reference implementation."""

import hashlib
import random
import re
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

import pytest
from pyspark.sql import functions as F

from swarmlens.llm import corpus
from swarmlens.llm.decontamination import measure_contamination
from swarmlens.llm.positional_index import PositionalIndex
from swarmlens.llm.queries import benchmark_contamination
from tests.llm.made_up_text import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
)
from tests.made_up import make_dataframe
from tests.support import executed_plans, get_final_plan, rows, require_sample_folder


def reference_words(text):
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def digest(ids):
    return hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()


def reference_report(docs, items, window):
    """Yield the expected ``(doc_id, n_words, n_hit, item_ids)`` for each document."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = reference_words(text)
        for start in range(max(len(words) - window + 1, min(len(words), 1))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    for doc_id, text in docs:
        words = reference_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize(
    "full_index, broadcast_bytes", [(True, corpus.BROADCAST_BYTES), (False, -1)]
)
def test_matches_reference_on_small_vocabulary_and_edge_cases(
    spark, monkeypatch, full_index, broadcast_bytes
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)

    def generate_text(count):
        return "".join(
            rng.choice(["a", "A", "b", "É", "é", "7"]) + rng.choice(" -_\n")
            for _ in range(count)
        )

    docs = [
        (None, "two, WORDS"),
        *enumerate([*EDGE_CASE_TEXTS, *map(generate_text, range(90))]),
    ]
    docs += [(200, "b"), (200, "x one"), (200, "x one")]
    items = [
        *enumerate(generate_text(count) for count in (3, 4, 4, 5, 9, 12)),
        (10, "one"),
        (10, "one"),
        (None, "two words"),
    ]
    items += [
        (11, None),
        (12, "?!"),
        (13, "and again and again"),
        (14, "never seen a b"),
        (15, "École"),
    ]
    report = measure_contamination(
        with_clashing_columns(documents(spark, docs)),
        with_clashing_columns(make_dataframe(spark, BENCHMARK_SCHEMA, items)),
        window=4,
        full_index=full_index,
    )
    assert rows(report.drop("near_item_ids")) == [
        (*row, row[2] > 0) for row in reference_report(docs, items, 4)
    ]


def test_proximity_search_matches_shifted_or_swapped_words_within_slop(spark):
    padding = "so " * 29
    texts = [
        "we all love rare birds",
        "we all just love rare birds",
        "all we love rare birds",
        "we all love rare",
    ]
    index = PositionalIndex(
        documents(
            spark, [padding + text for text in [*texts, "we all love rare a b c birds"]]
        )
    )
    phrases = spark.range(1).select(
        F.col("id").alias("phrase"), F.split(F.lit(texts[0]), " ").alias("words")
    )
    for slop, expected in [
        (0, [(0, 29, True)]),
        (2, [(0, 29, True), (1, 30, False), (2, 29, False)]),
    ]:
        matches = (
            index.search(phrases, slop)
            .join(index.documents, "doc")
            .select("row.doc_id", "start", "exact")
        )
        assert rows(matches) == expected
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_final_plan(matches))


def test_search_scans_postings_twice_without_recounting_terms(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    index = PositionalIndex(documents(spark, ["a b c a", "b c d"]))
    assert sorted(row["count"] for row in index.lexicon.collect()) == [1, 2, 2, 2]
    phrases = spark.range(1).selectExpr("id AS phrase", "array('a', 'b', 'c') AS words")
    with executed_plans(spark) as plans:
        assert index.search(phrases).join(index.documents, "doc").count() == 1
    postings_folder = index.postings.inputFiles()[0].split("/")[-2]
    assert sum(plan.count(postings_folder) for plan in plans) == 2


def test_handles_empty_inputs(spark):
    docs = documents(spark, ["a b"])
    benchmark = make_dataframe(spark, BENCHMARK_SCHEMA, [(1, "a b")])
    assert rows(measure_contamination(docs, benchmark.limit(0))) == [
        (0, 2, 0, [], [], False)
    ]
    assert rows(measure_contamination(docs.limit(0), benchmark)) == []


def test_matches_reference_on_sample_dataset(spark):
    folder = require_sample_folder("sf0.01")
    docs, items = (
        spark.read.parquet(f"{folder}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    expected = [
        (doc_id, n_words, n_hit, len(ids), digest(ids), n_hit > 0)
        for doc_id, n_words, n_hit, ids in reference_report(
            rows(docs.select("doc_id", "text")), rows(items), 10
        )
    ]
    assert rows(benchmark_contamination(spark, folder).drop("n_near_items")) == expected
    assert any(row[-1] for row in expected)
