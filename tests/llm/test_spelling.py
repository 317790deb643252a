"""Tests for edit neighbourhoods and spelling groups, checked against brute-force edits over the full alphabet."""

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest

from swarmlens.llm.reduced_alphabet import ReducedWords
from swarmlens.llm.spelling import group_spellings, extract_words
from tests.llm.made_up_text import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.made_up import make_dataframe
from tests.support import rows


def generate_single_edits(word, alphabet):
    splits = [(word[:pos], word[pos:]) for pos in range(len(word) + 1)]
    return {
        head + char + tail[n_deleted:]
        for head, tail in splits
        for char in ("", *alphabet)
        for n_deleted in (0, 1)
    }


def reference_tokenize(text):
    return re.findall(
        "[A-Za-zÀ-ÿ]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )


def reference_spelling_groups(occurrences, min_length=5, min_count=3):
    """Return the expected ``(word, form, root, n, n_near, form_n)`` row for each word that meets the thresholds."""
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    alphabet = set("".join(counts))
    neighbours = {
        word: (generate_single_edits(word, alphabet) & counts.keys()) - {word}
        for word in counts
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: other
        for word, other in top_neighbour.items()
        if counts[other] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    )


def uses(spark, counts):
    return make_dataframe(
        spark, "word string", [(word,) for word in Counter(counts).elements()]
    )


def test_neighbours_are_all_reduced_words_within_one_edit():
    vocabulary = ["", "a", "aab", "cabbac", "ddd"]
    reduced = ReducedWords.of(pa.array(vocabulary), 3)
    neighbours = np.stack(list(reduced.neighbours()))
    for i, word in enumerate(vocabulary):
        expected = ReducedWords.of(
            pa.array(generate_single_edits(word, "abc")), 3
        ).codes
        assert set(neighbours[:, reduced.owners == i].ravel()) == set(expected)


@pytest.mark.parametrize("n_symbols", [1, 3, 8])
def test_groups_are_independent_of_reduced_alphabet_size(spark, n_symbols):
    rng = random.Random(n_symbols)
    counts = {
        "".join(rng.choices("aié\U0001d4b6ﬁ", k=rng.randint(4, 7))): rng.randint(1, 13)
        for _ in range(1500)
    }
    groups_df = group_spellings(
        with_clashing_columns(uses(spark, {**counts, None: 5})), n_symbols=n_symbols
    )
    assert rows(groups_df) == reference_spelling_groups(Counter(counts).elements())


def test_grouping_handles_ties_ratio_boundary_long_chains_and_long_words(spark):
    chain = {"z" * (5 + step): 3 * 2**step for step in range(9)}
    long_word = "ab" * 3000
    counts = {
        "horse": 3,
        "house": 6,
        "héuse": 12,
        "Horse": 6,
        "mouse": 11,
        long_word: 3,
        f"{long_word}c": 9,
        **chain,
    }
    groups = {row[0]: row[1:] for row in rows(group_spellings(uses(spark, counts)))}
    assert groups["horse"] == ("Horse", "Horse", 3, 2, 6) and groups["house"] == (
        "héuse",
        "héuse",
        6,
        3,
        12,
    )
    assert groups["mouse"] == (None, "mouse", 11, 1, None) and groups[long_word][
        1:
    ] == (f"{long_word}c", 3, 1, 9)
    assert {groups[word][1] for word in chain} == {"z" * 13}


def test_extract_words_handles_edge_cases_and_duplicate_rows(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "Ärger×2 l'Été"),
        (3, EDGE_CASE_TEXTS[3]),
    ]
    words_df = extract_words(with_clashing_columns(documents(spark, docs)))
    assert Counter(map(tuple, words_df.collect())) == Counter(
        (doc_id, word) for doc_id, text in docs for word in reference_tokenize(text)
    )


def test_empty_input_returns_no_rows(spark):
    assert group_spellings(extract_words(documents(spark, []))).collect() == []
