"""Synthetic labelled paragraphs for the license classifier, built from license names, notices and filler sentences."""

import random
from collections.abc import Iterator, Mapping, Sequence

from swarmlens.llm.license_notices import (
    FAMILIES,
    OTHER,
    UNKNOWN,
    UNLISTED,
    LicenseFamily,
)

# Every fourth template, filler sentence and unlisted license is held out of training.
_HELD_OUT_EVERY = 4
# Notices longer than this many words get random word dropout. Title-case words are kept to preserve names.
_SHORT_NOTICE_THRESHOLD = 12
_WORD_DROPOUT_RATE = 0.08

_GRANT_TEMPLATES = (
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
    "We publish this package under {}",
    "Distributed under the terms of {}",
    "SPDX-License-Identifier: {}",
    "Text is available under {}",
    "You are welcome to reuse these pages under {}",
    "Use of this source code is governed by {}",
    "The contents of this file are subject to {}",
    "This project is covered by {}",
    "All examples are subject to the terms of {}",
    "License: {}",
    "This program is free software: you can redistribute it and/or modify it under the terms of {}",
    "The materials are made available and published under {}",
    "Copying is governed by the conditions of {}",
    "This package uses {}",
    "Feel free to reuse it under {}",
    "We provide our software to you under the conditions of {}",
    "The repository uses {} throughout",
)
_MENTION_TEMPLATES = (
    "This license is compatible with {}",
    "If that is what you want to do, use {} instead of this License",
    "It complements {}, which is designed for other purposes",
    "Lawyers often compare it with {}",
    "The article discusses the history of {}",
    "You have permission to link or combine any covered work with a work under {}",
    "The abbreviation refers to {}",
    "Students asked about the history of {}",
    "A Secondary License means either {} or any later version",
    "Our terms are similar to {}, but differ from it",
    "We recommend releasing examples under your choice of license, such as {}",
    "Its rules are similar to those of {}",
    "You may convey it in the manner specified by section 6 of {}",
    "Accompany the object code with a copy of {} and this license document",
    "Most releases have also been {}-compatible",
    "Critics argue about whether it is compatible with {}",
    "Unlike {}, it lets you keep your changes to yourself",
    "People often ask about {} and compare it with others",
    "Some argue that {} is too strict",
)
_NAME_PATTERNS = (
    "the {} License",
    "the {} Public License",
    "the {} Software License",
    "the {}",
    "{}-1.0",
)
_VERSIONS = (
    "",
    "",
    "",
    ", version 2.0",
    ", Version 3",
    ", version 2 or later",
    " v1.1",
    ", version 1.0",
    " 4.0",
)
# Hard negatives: sentences that use license vocabulary but grant no license.
_ORDINARY_SENTENCES = (
    "She renewed her driving license at the public office on Monday",
    "The restaurant is licensed to serve wine under the new rules",
    "Version 2.0 of the software was released last spring",
    "The general public may use the library free of charge",
    "The Apache lived in the mountains, and the gnu lives on the plains",
    "He studied at MIT and later went to work for Mozilla",
    "All seats in the front row are reserved for guests",
    "The foundation defends the human rights of all workers",
    "This program writes a copy of the source file to a binary format",
    "Under the terms of the deal, the company may obtain a new domain",
    "The House of Commons debated creative work and international trade",
    "You can modify the code if the following test fails",
    "Smoking is strictly prohibited without written permission",
    "The score rose from 3.0 to 4.0, as published by the authors",
    "Ich fahre mit dem Zug, et sa voiture reste ici",
    "Please send the documentation to me and cc the publisher",
    "All rights granted under this agreement end in June",
    "The Free Software Foundation may publish revised versions of this License",
    "Anyone is permitted to copy and distribute this license document",
)
_COPYRIGHT_LINE = "Copyright 2020 The Authors. All rights reserved"
_COPYRIGHT_SHARE = 0.2


def get_reference_phrases(family: LicenseFamily) -> list[str]:
    """Return the phrases used to confirm a predicted family: its notices, and its names without leading articles."""
    return [*family.notices, *map(_strip_leading_article, family.names)]


def generate_labelled_paragraphs(
    families: Mapping[str, LicenseFamily] = FAMILIES,
    per_name: int = 20,
    *,
    held_out: bool = False,
    seed: int = 0,
) -> list[dict[str, str]]:
    """Generate ``text, family`` records: ``per_name`` for each name and notice of a family, plus negative examples.

    Negative examples grant an unlisted license using the same templates, only mention a listed one, or contain filler
    or a few random words from a notice. Apart from the standard notices, the ``held_out`` split shares no sentence
    templates or unlisted licenses with the training split, so it measures performance on unseen data.
    """
    rng = random.Random(seed)

    def sample_from_split(options: Sequence[str]) -> str:
        return rng.choice(
            [
                option
                for i, option in enumerate(options, 1)
                if (i % _HELD_OUT_EVERY == 0) == held_out
            ]
        )

    def render_template(templates: Sequence[str], name: str) -> str:
        template = sample_from_split(templates)
        return template.format(
            _strip_leading_article(name)
            if template.endswith(": {}")
            else name + rng.choice(_VERSIONS)
        )

    def build_paragraph(sentence: str, family: str) -> dict[str, str]:
        sentences = [
            sentence,
            *(
                sample_from_split(_ORDINARY_SENTENCES)
                for _ in range(rng.choice([0, 0, 1, 2]))
            ),
        ]
        if family != UNKNOWN and rng.random() < _COPYRIGHT_SHARE:
            sentences.append(_COPYRIGHT_LINE)
        return {
            "text": ". ".join(rng.sample(sentences, len(sentences))),
            "family": family,
        }

    def generate_sentences(
        label: str, family: LicenseFamily
    ) -> Iterator[tuple[str, str]]:
        for name in family.names:
            yield render_template(_GRANT_TEMPLATES, name), label
            # This name occurs only once, so it is always out of vocabulary.
            random_name = rng.choice(_NAME_PATTERNS).format(f"L{rng.getrandbits(40)}")
            unlisted_grants = [
                (render_template(_GRANT_TEMPLATES, other), OTHER)
                for other in (sample_from_split(UNLISTED.names), random_name)
            ]
            yield rng.choice(
                [(render_template(_MENTION_TEMPLATES, name), UNKNOWN), *unlisted_grants]
            )
        for words in map(str.split, family.notices):
            if len(words) > _SHORT_NOTICE_THRESHOLD:
                words = [
                    word
                    for word in words
                    if word.istitle() or rng.random() > _WORD_DROPOUT_RATE
                ]
            yield " ".join(words), label
        words = rng.choice(get_reference_phrases(family)).split()
        sampled_words = " ".join(
            rng.sample(words, rng.randint(0, min(4, len(words) // 3)))
        )
        yield sampled_words, UNKNOWN
        yield rng.choice(
            [
                (sample_from_split(_ORDINARY_SENTENCES), UNKNOWN),
                (sample_from_split(UNLISTED.notices), OTHER),
            ]
        )

    return [
        build_paragraph(*example)
        for item in families.items()
        for _ in range(per_name)
        for example in generate_sentences(*item)
    ]


def _strip_leading_article(name: str) -> str:
    first, _, rest = name.partition(" ")
    return rest if first in ("a", "an", "the") else name
