"""Test recompression for local consistency, and repeated passage removal against a brute-force sliding window."""

import hashlib
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swarmlens.llm import corpus
from swarmlens.llm.batches import find_run_starts, mix_bits
from swarmlens.llm.queries import repeated_passages
from swarmlens.llm.recompression import recompress, window_anchors
from swarmlens.llm.repeated_passages import remove_repeated_passages
from tests.llm.made_up_text import (
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
    words,
)
from tests.support import rows, require_sample_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Repeating short patterns over a small vocabulary produces runs and periodicity at every recompression level.
repetitive_sequences = st.lists(
    st.tuples(st.lists(st.integers(1, 3), min_size=1, max_size=4), st.integers(1, 6)),
    max_size=12,
).map(
    lambda patterns: [
        word for pattern, n_repeats in patterns for word in pattern * n_repeats
    ]
)


def hash_sequence(sequence):
    return mix_bits(mix_bits(np.array(sequence, np.uint64)))


def reference_passage_removal(docs, window):
    """Compute ``doc_id, n_words, n_removed`` and the remaining text for each document by checking every window."""
    tokenized_docs = [
        (math.inf if doc_id is None else doc_id, re.findall(WORD_PATTERN, text or ""))
        for doc_id, text in docs
    ]
    min_rank_by_passage = defaultdict(lambda: math.inf)
    for rank, tokens in tokenized_docs:
        for start in range(len(tokens) - window + 1):
            passage = " ".join(tokens[start : start + window])
            min_rank_by_passage[passage] = min(min_rank_by_passage[passage], rank)
    expected = []
    for (doc_id, _), (rank, tokens) in zip(docs, tokenized_docs):
        keep_mask = np.ones(len(tokens), bool)
        for start in range(len(tokens) - window + 1):
            if min_rank_by_passage[" ".join(tokens[start : start + window])] < rank:
                keep_mask[start : start + window] = False
        remaining_tokens = [token for token, keep in zip(tokens, keep_mask) if keep]
        expected.append(
            (
                doc_id,
                len(tokens),
                len(tokens) - len(remaining_tokens),
                " ".join(remaining_tokens),
            )
        )
    return sorted(expected, key=repr)


def make_overlapping_docs(window):
    """Build documents by concatenating slices of a few base texts, mostly near the window size, plus edge cases."""
    rng = random.Random(window)
    base_texts = [
        words(rng, 400),
        words(rng, 400, "dd"),
        ["la"] * 400,
        ["tick", "tock"] * 200,
        rng.choices("ab", k=400),
    ]
    texts = [*EDGE_CASE_TEXTS, "and again " * 100]
    for _ in range(120):
        tokens = []
        for _ in range(rng.randrange(4)):
            start = rng.randrange(200)
            tokens += rng.choice(base_texts)[
                start : start + rng.choice([window - 1, window, window + 1, 150])
            ]
            tokens += words(rng, rng.choice([0, 1, 70]))
        texts.append(rng.choice([" ", "\n", " \t"]).join(tokens))
    docs = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    repeated_text = " ".join(words(rng, 80) * 2)
    shared_text = " ".join(words(rng, 90))
    edge_case_docs = [
        (600, repeated_text),
        (601, shared_text),
        (601, f"{shared_text} too"),
        (None, shared_text),
        (None, repeated_text[::-1]),
    ]
    return [
        *docs,
        *docs[-5:],
        *edge_case_docs,
        edge_case_docs[-1],
        (602, shared_text.upper()),
    ]


@settings(max_examples=150, deadline=None)
@given(
    repetitive_sequences,
    repetitive_sequences,
    repetitive_sequences,
    st.sampled_from([1, 2, 7, 20, 50]),
)
def test_equal_windows_have_equal_anchors_regardless_of_context(
    prefix, passage, suffix, window
):
    anchors_by_window = defaultdict(set)
    for sequence in (passage, prefix + passage + suffix, suffix + passage + passage):
        for start, anchor in zip(
            range(len(sequence) - window + 1),
            window_anchors(hash_sequence(sequence), window),
        ):
            anchors_by_window[tuple(sequence[start : start + window])].add(anchor)
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())


@settings(max_examples=50, deadline=None)
@given(repetitive_sequences)
def test_each_symbol_expands_to_one_word_sequence(sequence):
    expansions = {}
    for symbols in recompress(hash_sequence(sequence), 12):
        for symbol_id, start, stop, low, high in zip(*symbols):
            assert (
                expansions.setdefault(symbol_id, sequence[start:stop])
                == sequence[start:stop]
            )
            assert low <= start < stop <= high


def test_anchors_are_sparse():
    for sequence, max_anchors in (
        (range(1, 20_001), 2000),
        ([7] * 20_000, 1),
        ([7, 8, 9] * 7000, 1),
    ):
        assert (
            len(find_run_starts(window_anchors(hash_sequence(sequence), 50)[:-49]))
            <= max_anchors
        )


@pytest.mark.parametrize("window, broadcast_bytes", [(50, 2**20), (6, -1), (1, 2**20)])
def test_removes_exactly_the_passages_seen_in_earlier_documents(
    spark, monkeypatch, window, broadcast_bytes
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    docs = make_overlapping_docs(window)
    cleaned_rows = remove_repeated_passages(
        with_clashing_columns(documents(spark, docs)), window=window
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            " ".join(re.findall(WORD_PATTERN, row.text or "")),
        )
        for row in cleaned_rows
    ]
    assert sorted(actual, key=repr) == reference_passage_removal(docs, window)


def test_reports_removed_spans_and_preserves_remaining_whitespace(spark):
    docs_df = documents(
        spark, ["a b c", " één\n\na  b\tc\ntwo\ta b c a b c", None, "a b c"]
    )
    assert rows(remove_repeated_passages(docs_df, window=3)) == [
        (0, "a b c", 3, 0, []),
        (1, " één\n\ntwo\t", 11, 9, [(1, 3), (5, 6)]),
        (2, None, 0, 0, []),
        (3, "", 3, 3, [(0, 3)]),
    ]


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_sample_dataset_matches_reference(spark):
    folder = require_sample_folder("sf0.01")
    docs = rows(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    )
    expected = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in reference_passage_removal(docs, 50)
    ]
    assert rows(repeated_passages(spark, folder)) == sorted(expected)
