"""Test the manifest against in-memory reference Merkle trees and deliberately corrupted copies of the data."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.errors import AnalysisException

from swarmlens.llm.manifest import (
    Manifest,
    compute_root_from_proof,
    proof_digest,
    write_manifest,
)
from tests.llm.made_up_text import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    with_clashing_columns,
)
from tests.made_up import make_dataframe
from tests.support import rows


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(record):
    doc_id, text, lang, source, n_chars = record
    values = (doc_id, source, lang, n_chars, text)
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_merkle_tree(nodes, fanout):
    """Return the Merkle root of ``nodes`` and each node's proof as a list of ``(before, after)`` sibling hashes."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + fanout] for start in range(0, len(nodes), fanout)]
    root, parent_proofs = reference_merkle_tree(
        [sha256("".join(group)) for group in groups], fanout
    )
    steps = [
        [("".join(group[:i]), "".join(group[i + 1 :])) for i in range(len(group))]
        for group in groups
    ]
    return root, [
        [step, *parent_proof]
        for group_steps, parent_proof in zip(steps, parent_proofs)
        for step in group_steps
    ]


def reference_manifest(records, fanout=16):
    """Return ``record, leaf, subroot, root, proof`` for each record."""

    def sort_key(record):
        return [
            (value is not None, value)
            for value in (record[3] and record[3].encode() or b"", record[0])
        ]

    sorted_records = sorted(
        records,
        key=lambda record: (
            record[3] is not None,
            sort_key(record),
            plain_leaf(record),
        ),
    )
    source_groups = [
        list(group) for _, group in groupby(sorted_records, lambda record: record[3])
    ]
    subtrees = [
        reference_merkle_tree(list(map(plain_leaf, group)), fanout)
        for group in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (record, plain_leaf(record), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for record, proof in zip(group, proofs)
    ]


def make_records(source_sizes):
    ids = iter(random.Random(1).sample(range(-100, 5000), sum(source_sizes.values())))
    return [
        (next(ids), f"Text {n}", "aa", source, n)
        for source, size in source_sizes.items()
        for n in range(size)
    ]


@pytest.mark.parametrize("fanout", [16, 5])
def test_digests_and_proofs_match_reference_for_fanout_boundaries_and_edge_cases(
    spark, tmp_path, fanout
):
    source_sizes = {
        None: 17,
        "": 1,
        "web": 257,
        "Web": 16,
        "\U0001f30d": 256,
        "ﬁ": 2,
        **{f"s{n}": 1 for n in range(11)},
    }
    records = make_records(source_sizes) + [
        (None, text, None, "odd", None) for text in EDGE_CASE_TEXTS
    ]
    records += [records[0], (records[0][0], "another text", "", None, -1)]
    manifest = write_manifest(
        with_clashing_columns(make_dataframe(spark, DOCUMENTS_SCHEMA, records)),
        str(tmp_path),
        fanout=fanout,
    )

    expected = [
        (record[0], *digests)
        for record, *digests in reference_manifest(records, fanout)
    ]
    proofs_df = Manifest(spark, str(tmp_path)).proofs()
    actual = proofs_df.select(
        "*",
        compute_root_from_proof(proofs_df.leaf, proofs_df.proof),
        proof_digest(proofs_df.proof),
    ).collect()
    assert sorted(
        ((*row[:4], list(map(tuple, row.proof))) for row in actual), key=repr
    ) == sorted(expected, key=repr)
    assert all(
        row[5:] == (manifest.root, sha256("".join(map("".join, row.proof))))
        for row in actual
    )
    assert dict(rows(manifest.subroots().drop("subroot"))) == {
        **source_sizes,
        None: 19,
        "odd": len(EDGE_CASE_TEXTS),
    }


def test_distinguishes_changed_missing_and_added_rows(spark, tmp_path):
    records = [
        (doc_id, f"Text {n}", "aa", "web", 0)
        for n, doc_id in enumerate([None, 1, 2, 3, 4, 4])
    ]
    changed = [(doc_id, "text", "aa", "web", 0) for doc_id in (2, 4)]
    added = (9, "New", "aa", "web", 0)
    manifest = write_manifest(
        make_dataframe(spark, DOCUMENTS_SCHEMA, records), str(tmp_path)
    )
    corrupted_df = make_dataframe(
        spark, DOCUMENTS_SCHEMA, [*records[:2], records[4], *changed, added]
    )

    def compute_root_with_replacement(index, record):
        return sha256(
            "".join(map(plain_leaf, [*records[:index], record, *records[index + 1 :]]))
        )

    assert rows(
        manifest.verify(with_clashing_columns(corrupted_df)).select(
            "doc_id", "verified", "folded_root"
        )
    ) == [
        (None, True, manifest.root),
        (1, True, manifest.root),
        (2, False, compute_root_with_replacement(2, changed[0])),
        (3, False, None),
        (4, False, compute_root_with_replacement(5, changed[1])),
        (4, True, manifest.root),
    ]
    assert rows(manifest.strangers(corrupted_df)) == [
        (record[0], plain_leaf(record)) for record in (*changed, added)
    ]


def test_single_leaf_is_root_and_overwrite_is_rejected(spark, tmp_path):
    record = (None, None, None, None, None)
    manifest = write_manifest(
        make_dataframe(spark, DOCUMENTS_SCHEMA, [record]), str(tmp_path)
    )
    assert rows(manifest.proofs()) == [(None, *[sha256("-----")] * 3, [])]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_manifest(make_dataframe(spark, DOCUMENTS_SCHEMA, []), str(tmp_path))


def test_empty_input(spark, tmp_path):
    empty_df = make_dataframe(spark, DOCUMENTS_SCHEMA, [])
    manifest = write_manifest(empty_df, str(tmp_path))
    assert manifest.root is None and manifest.verify(empty_df).collect() == []
