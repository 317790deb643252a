"""Test licence scanning on notices and licences unseen in training, and against a reference scanner.

The paragraphs are synthetic. Full licence texts are read from the operating system when available.
"""

import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from swarmlens.llm import queries
from swarmlens.llm.license_examples import generate_labelled_paragraphs
from swarmlens.llm.license_notices import OTHER, PROPRIETARY, UNKNOWN
from swarmlens.llm.licenses import classify_paragraphs, fit_licenses, scan_licenses
from tests.llm.made_up_text import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.made_up import make_dataframe
from tests.support import get_final_plan, rows, require_sample_folder

LICENSE_NOTICES = {
    'This file is licensed under the Apache License,\nVersion 2.0 (the "License"); you may not remove this.': "Apache",
    "The code on this site is released under the MIT licence.": "MIT",
    "Redistribution and use in source and binary forms are permitted provided that these conditions are met.": "BSD",
    "Our tool is licensed under the GNU General Public License, version 2 or later.": "GPL",
    "The library is licensed under the GNU Lesser General Public License.": "LGPL",
    "LICENSED UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE.": "AGPL",
    "Photos are licensed under CC BY-SA 3.0.": "CC-BY-SA",
    "This post is licensed under a Creative Commons Attribution-NonCommercial 4.0 License.": "CC-BY-NC",
    "© 2031 Example Ltd. All Rights Reserved.": "proprietary",
    "It is not licensed under the GNU GPL but released under the Mozilla Public License.": "MPL",
    "It is released under the MIT License and does not come with support.": "MIT",
    "My fishing license expires in May, so the general public must wait.": UNKNOWN,
    "Apache helicopters flew over the reserved area at version speed.": UNKNOWN,
    "Er kam mit dem Rad.": UNKNOWN,
}
UNSEEN_LICENSES = (
    "Server Side Public",
    "Academic Free",
    "Business Source",
    "Zope Public",
    "PostgreSQL",
    "GNU Verbatim",
)
NEGATION_TEMPLATES = (
    "This project is not licensed under {}.",
    "The code isn't released under {}.",
    "It is no longer distributed under the terms of {}.",
    "None of these files are available under {}.",
    "Being licensed under {} was never an option.",
)
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
WHOLE_LICENSES = {
    "Apache": ["Apache-2.0"],
    "BSD": ["BSD"],
    "GPL": ["GPL-1", "GPL-2", "GPL-3"],
    "LGPL": ["LGPL-2", "LGPL-2.1", "LGPL-3"],
    "MPL": ["MPL-1.1", "MPL-2.0"],
    "public-domain": ["CC0-1.0"],
    "GFDL": ["GFDL-1.2", "GFDL-1.3"],
    UNKNOWN: ["Artistic"],
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_licenses(spark)


def build_reference_scanner(model):
    """Return a function that maps a text to its licence family and that family's evidence score."""
    weights = dict(model.weights.collect())
    templates = dict(model.templates.collect())
    negation_pattern = re.compile(
        r"\b(not|never|neither|nor|none|nothing|no\s+longer|cannot)\b|n['’]t\b"
    )

    def scan(text):
        evidence, has_other_license = Counter(), False
        for paragraph in re.split(
            r"\n\s*\n|(?<=[.!?])\r?\n",
            (text or "").lower().replace("licence", "license"),
        ):
            clauses = re.split(
                r"(?<=[.,;:!?()])\s|\s(?=\(|(?:but|except|unless|and)\b)", paragraph
            )
            words = re.findall(
                r"[^\W_]+",
                " ".join(
                    clause for clause in clauses if not negation_pattern.search(clause)
                ),
            )
            ngrams = {*words, *map(" ".join, zip(words, words[1:]))} & weights.keys()
            logits = np.sum([model.intercepts, *map(weights.get, ngrams)], axis=0)
            logits[0] += model.unknown_shift
            exp_logits = np.exp(logits / model.temperature)
            family, probability = (
                model.families[exp_logits.argmax()],
                exp_logits.max() / exp_logits.sum(),
            )
            has_other_license |= family == OTHER and probability >= 0.5
            family_templates = [
                dict(template.grams) for template in templates.get(family, ())
            ]
            similarities = [
                sum(map(template.get, template.keys() & ngrams))
                / sum(template.values())
                for template in family_templates
            ]
            if probability >= 0.5 and max(similarities, default=0) >= 0.6:
                overlap_counts = [
                    len(template.keys() & ngrams) for template in family_templates
                ]
                evidence[family] += (
                    probability * np.multiply(similarities, overlap_counts).max()
                )
        if has_other_license or evidence.keys() - {PROPRIETARY}:
            del evidence[PROPRIETARY]
        family, score = (evidence.most_common(1) or [(UNKNOWN, None)])[0]
        return family, pytest.approx(score, abs=1e-3)

    return scan


def test_detects_notices_in_prose_and_ignores_incidental_keywords(spark, model):
    rng = random.Random(1)
    texts = [
        f"First paragraph.\n\n{notice}\n{generate_prose(rng, 80)}"
        for notice in LICENSE_NOTICES
    ]
    result_df = scan_licenses(documents(spark, texts), model)
    expected = [
        (doc_id, family, None if family == UNKNOWN else 1)
        for doc_id, family in enumerate(LICENSE_NOTICES.values())
    ]
    assert rows(result_df.select("doc_id", "family", "paragraph")) == expected
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_final_plan(result_df))


def test_unlisted_licenses_and_negated_notices_are_unknown(spark, model):
    names = [
        f"the {name} License"
        for name in (*UNSEEN_LICENSES, "Eclipse Public", "Artistic", "zlib", "ISC")
    ]
    grant_templates = (
        "Licensed under {}, version 2.0.",
        "Released under {}.",
        "This work is licensed under {}, version 3.",
    )
    texts = [
        template.format(name)
        for template in grant_templates
        for name in [*names, "EUPL", "the WTFPL"]
    ]
    texts += [
        template.format(name)
        for template in NEGATION_TEMPLATES
        for name in ("the MIT License", "the GNU GPL", "CC BY-NC 4.0")
    ]
    assert not re.search(
        "|".join(UNSEEN_LICENSES),
        str(
            [
                *generate_labelled_paragraphs(),
                *generate_labelled_paragraphs(held_out=True),
            ]
        ),
    )
    false_positives = (
        scan_licenses(documents(spark, texts), model)
        .filter(f"family <> '{UNKNOWN}'")
        .collect()
    )
    assert [(texts[row.doc_id], row.family) for row in false_positives] == []


def test_any_license_grant_overrides_all_rights_reserved(spark, model):
    expected_by_grant = {
        "Licensed under the MIT License.": (["MIT"], 0),
        "This program is made available under the terms of the Zope Public License.": (
            [],
            1,
        ),
        "It was written in May.": ([PROPRIETARY], 0),
    }
    texts = [
        f"Copyright Example Ltd. All rights reserved.{separator}{grant}"
        for grant in expected_by_grant
        for separator in " \n"
    ]
    results = rows(
        scan_licenses(documents(spark, texts), model).select(
            "doc_id", "families", "n_other"
        )
    )
    assert [row[1:] for row in results] == [
        expected for expected in expected_by_grant.values() for _ in range(2)
    ]


def test_full_license_texts_match_only_their_own_family(spark, model):
    family_by_path = {
        SYSTEM_LICENSES / name: family
        for family, names in WHOLE_LICENSES.items()
        for name in names
    }
    if not all(map(Path.exists, family_by_path)):
        pytest.skip("the operating system carries no licence texts")
    texts = [path.read_text() for path in family_by_path]
    results = rows(
        scan_licenses(documents(spark, texts), model).select(
            "doc_id", "family", "evidence", "families"
        )
    )
    assert [row[3] for row in results] == [
        [family] * (family != UNKNOWN) for family in family_by_path.values()
    ]
    assert [row[1:3] for row in results] == list(
        map(build_reference_scanner(model), texts)
    )


@pytest.mark.parametrize("held_out", [False, True])
def test_classifier_is_accurate_and_calibrated_on_new_paragraphs(
    spark, model, held_out
):
    examples = generate_labelled_paragraphs(per_name=7, held_out=held_out, seed=99)
    predictions = classify_paragraphs(
        documents(spark, [example["text"] for example in examples]), model
    ).collect()
    label_pairs = [
        {row.family, examples[row.document.doc_id]["family"]} for row in predictions
    ]
    # Confusing OTHER with UNKNOWN is acceptable because a scan reports both as unknown.
    assert (
        np.mean([len(pair) == 1 or pair == {OTHER, UNKNOWN} for pair in label_pairs])
        > 0.93
    )
    is_correct = [len(pair) == 1 for pair in label_pairs]
    assert np.mean([row.probability for row in predictions]) == pytest.approx(
        np.mean(is_correct), abs=0.03
    )


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    docs_df = documents(
        spark, [notice for notice, family in LICENSE_NOTICES.items() if family == "BSD"]
    )
    assert rows(
        scan_licenses(docs_df, model, min_similarity=1.0).select(
            "family", "n_unconfirmed"
        )
    ) == [(UNKNOWN, 1)]


def test_handles_edge_cases_ties_and_notice_at_end_of_long_text(spark, model):
    repeated_notice = "All rights reserved.\nAll rights reserved."
    long_text = f"{generate_prose(random.Random(2), 100_000)}.\nReleased under the MIT License.\nLicensed under the GNU GPL."
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, repeated_notice),
        (50, repeated_notice),
        (50, repeated_notice),
        (50, "nothing"),
        (60, long_text),
    ]
    results = scan_licenses(
        with_clashing_columns(documents(spark, docs)), model
    ).collect()
    detections = [row for row in results if row.family != UNKNOWN]
    assert len(results) == len(docs) and sorted(
        row.doc_id or 0 for row in detections
    ) == [0, 50, 50, 60]
    assert {
        (row.paragraph, *row.families) for row in detections if row.doc_id != 60
    } == {(0, "proprietary")}
    assert [row.families for row in detections if row.doc_id == 60] == [["GPL", "MIT"]]


@pytest.mark.parametrize("family", [None, "other", "MIT"])
def test_fits_on_unlabelled_or_single_family_examples(spark, family):
    train_df = make_dataframe(
        spark,
        "text string, family string",
        [(f"Under the MIT License {n}", family) for n in range(9)],
    )
    result_df = scan_licenses(
        documents(spark, ["Released under the MIT License."]),
        fit_licenses(spark, train_df),
    )
    assert result_df.first().family == ("MIT" if family == "MIT" else UNKNOWN)


def test_empty_input(spark, model):
    assert scan_licenses(documents(spark, []), model).collect() == []


def test_sample_dataset_matches_reference(spark, model, monkeypatch):
    monkeypatch.setattr(queries, "fit_licenses", lambda _: model)
    folder = require_sample_folder("sf0.01")
    scan = build_reference_scanner(model)
    docs = rows(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    )
    results = rows(
        queries.license_families(spark, folder).select("doc_id", "family", "evidence")
    )
    assert results == [(doc_id, *scan(text)) for doc_id, text in docs]
    notice_pattern = re.compile(
        "icensed under|Released under the MIT|All rights reserved"
    )
    assert [family != UNKNOWN for _, family, _ in results] == [
        bool(notice_pattern.search(text)) for _, text in docs
    ]
