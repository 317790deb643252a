"""Test the Jaccard similarity join and its R-tree against brute-force pairwise comparison."""

import random
import re
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest

from swarmlens.llm import corpus, jaccard_join
from swarmlens.llm.batches import map_groups
from swarmlens.llm.count_tree import CountTree
from swarmlens.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from swarmlens.llm.queries import jaccard_components
from tests.llm.made_up_text import (
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
    words,
)
from tests.support import rows, require_sample_folder


def reference_groups(docs, shingle_words, percent):
    """Compute ``doc_id, n_shingles, component_id, n_links`` for each document by comparing all pairs."""
    shingles = []
    for _, text in docs:
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+",
            (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
        )
        shingles.append(
            {
                " ".join(tokens[i : i + shingle_words])
                for i in range(
                    max(len(tokens) - shingle_words + 1, min(len(tokens), 1))
                )
            }
        )
    groups = [{index} for index in range(len(docs))]
    link_counts = [0] * len(docs)
    for a, b in combinations(range(len(docs)), 2):
        smaller, larger = sorted((len(shingles[a]), len(shingles[b])))
        if 100 * smaller >= percent * larger > 0 and 100 * len(
            shingles[a] & shingles[b]
        ) >= percent * len(shingles[a] | shingles[b]):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    component_ids = [
        min({docs[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    expected = zip(
        (doc_id for doc_id, _ in docs), map(len, shingles), component_ids, link_counts
    )
    return sorted(
        expected, key=lambda row: [(value is not None, value) for value in row]
    )


def apply_random_edits(rng, original, n_edits):
    edited = list(original)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = f"edit{rng.randrange(10**6)}"
    return edited


def make_near_duplicate_corpus():
    """Build a corpus of edited copies, a chain of overlapping windows, texts sharing a passage, and edge cases."""
    rng = random.Random(1)
    texts = list(EDGE_CASE_TEXTS)
    for length in (2, 6, 25, 60, 200, 1500):
        original = words(rng, length)
        for _ in range(25):
            variant = original[rng.choice([0, 0, 1, length // 8]) :] + words(
                rng, rng.choice([0, 0, 1, length // 10])
            )
            for _ in range(rng.randrange(length // 40 + 2)):
                variant[rng.randrange(len(variant))] = rng.choice(
                    ["EDIT", "edit", "Édit"]
                )
            texts.append(rng.choice([" ", "\n", " \t"]).join(variant))
    chain_words = words(rng, 400)
    passage = words(rng, 100)
    texts += [" ".join(chain_words[start : start + 120]) for start in range(0, 280, 5)]
    texts += [" ".join(passage + words(rng, n_extra)) for n_extra in range(0, 40, 2)]
    docs = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    return [
        *docs,
        docs[-1],
        (None, texts[-2]),
        (None, "all alone"),
        (docs[0][0], texts[100]),
    ]


@pytest.mark.parametrize(
    "size, percent, chunk_size, broadcast_bytes",
    [(3, 90, 4, -1), (5, 80, 1024, 2**20), (1, 50, 9, 2**20)],
)
def test_counts_each_similar_pair_exactly_once(
    spark, monkeypatch, size, percent, chunk_size, broadcast_bytes
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    docs = make_near_duplicate_corpus()
    docs_df = with_clashing_columns(documents(spark, docs))
    groups_df = near_duplicate_groups(
        docs_df,
        shingle_words=size,
        percent=percent,
        chunk_size=chunk_size,
        count_links=True,
    )
    assert rows(groups_df.drop("is_first")) == reference_groups(docs, size, percent)
    assert groups_df.filter("is_first AND NOT doc_id <=> component_id").isEmpty()


@pytest.mark.parametrize("size, percent, crowd_size", [(3, 90, 3), (1, 50, 10)])
def test_triangle_inequality_pruning_preserves_components(
    spark, size, percent, crowd_size
):
    rng = random.Random(2)
    original = words(rng, 150)
    # Two widely spread clusters whose centres are roughly the threshold distance apart.
    centres = original, apply_random_edits(rng, original, 3)
    cluster_members = [
        apply_random_edits(rng, centre, rng.randint(1, 4))
        for centre in centres
        for _ in range(60)
    ]
    docs = [
        *make_near_duplicate_corpus(),
        *enumerate(map(" ".join, cluster_members), 1000),
    ]
    settings = {
        "shingle_words": size,
        "percent": percent,
        "chunk_size": 7,
        "crowd_size": crowd_size,
    }
    groups_df = near_duplicate_groups(documents(spark, docs), **settings).drop(
        "is_first"
    )
    assert rows(groups_df) == [row[:3] for row in reference_groups(docs, size, percent)]


def test_large_near_duplicate_cluster_sends_only_small_blocks_to_tiles(
    spark, monkeypatch
):
    rng, tile_row_counts = random.Random(3), []
    original = words(rng, 300)
    docs_df = documents(
        spark, [" ".join(apply_random_edits(rng, original, 1)) for _ in range(3000)]
    )

    def map_groups_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return map_groups(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", map_groups_spy)
    groups_df = near_duplicate_groups(docs_df, shingle_words=3, percent=90)
    assert (
        rows(groups_df.groupBy("component_id").count()) == [(0, 3000)]
        and max(tile_row_counts) <= 64
    )


def test_deduplication_keeps_one_row_per_group_with_inclusive_threshold(spark):
    tokens = [f"w{i}" for i in range(10)]
    docs = [
        (5, " ".join(tokens)),
        (2, " ".join(tokens[:9])),
        (2, " ".join(tokens[:9])),
        (7, " ".join(tokens[2:])),
        (8, ""),
        (9, None),
    ]
    docs_df = with_clashing_columns(documents(spark, docs))
    deduplicated_df = drop_near_duplicates(docs_df, shingle_words=1, percent=90)
    assert deduplicated_df.columns == docs_df.columns and rows(deduplicated_df) == rows(
        docs_df.filter("doc_id <> 5").distinct()
    )


@pytest.mark.parametrize("count", [0, 1, 8, 9, 64, 700])
def test_count_tree_search_matches_brute_force(count):
    rng = np.random.default_rng(count)
    centres = rng.integers(0, 12, (6, 32))
    points, queries = (
        centres[rng.integers(0, 6, n)] + rng.integers(0, 3, (n, 32))
        for n in (count, 50)
    )
    min_sums, max_sums = (
        ufunc(queries[:, None], points).sum(axis=2)
        for ufunc in (np.minimum, np.maximum)
    )
    is_match = 100 * min_sums >= 88 * max_sums
    assert sorted(zip(*CountTree(points).search(queries, 88))) == sorted(
        zip(*np.nonzero(is_match))
    )


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_dataset_matches_reference(spark):
    folder = require_sample_folder("sf0.01")
    docs = rows(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    )
    assert rows(jaccard_components(spark, folder)) == [
        row[:3] for row in reference_groups(docs, 3, 90)
    ]
