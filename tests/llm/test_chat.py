"""Test chat formatting against hand-written output and with exact round trips. All turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from swarmlens.llm.chat import ChatTemplate, digest_conversations, format_conversations
from tests.llm.made_up_text import with_clashing_columns
from tests.made_up import make_dataframe
from tests.support import get_final_plan, rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def decode_conversations(parts, template):
    """Parse formatted parts into turns and the texts selected by the loss mask, both keyed by conversation ID."""
    formatted = F.col("formatted")
    parsed = parts.select(
        "conv_id",
        "part",
        template.turns(formatted),
        template.masked_texts(formatted, parts.loss_spans),
    )
    turns = defaultdict(list)
    masked_texts = defaultdict(list)
    for conv_id, _, part_turns, part_masked_texts in rows(parsed):
        turns[conv_id] += map(tuple, part_turns)
        masked_texts[conv_id] += part_masked_texts
    return turns, masked_texts


def test_merges_consecutive_turns_and_limits_loss_mask_to_assistant_text(spark):
    turns = [
        (1, 7, "assistant", "b</s>"),
        (1, 2, "assistant", "\U0001f30d"),
        (1, 0, "user", "hi"),
        (1, 9, "user", None),
    ]
    parts = format_conversations(make_dataframe(spark, TURNS_SCHEMA, turns))
    expected_text = (
        "<|im_start|>user\nhi<|im_end|>\n"
        "<|im_start|>assistant\n\U0001f30d<|im_sep|>b&#60;/s><|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert rows(parts) == [(1, 0, True, 3, expected_text, [(52, 1), (63, 9)])]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_final_plan(parts))


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[T]", "{+}", "[/T]", ())]
)
def test_adversarial_texts_and_edge_case_rows_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        "<",
        "<|im_",
        "end|>",
        "[",
        "&",
        "#",
        "&#60;",
        "&#38;",
        "&#10;",
        "\n",
        "é",
        " ",
        "\\",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "",
        "two\nlines",
        template.end,
    ]
    domains = ([None, *range(20)], [None, *range(-2, 9)], roles)
    turns = [
        (*map(rng.choice, domains), "".join(rng.choices(fragments, k=size)))
        for size in [*range(8)] * 30
    ]
    turns += [
        *turns[:20],
        (3, 1, "assistant", None),
        (4, 1, "assistant", "long " * 200_000),
    ]

    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        turns, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))
    parts = format_conversations(
        with_clashing_columns(make_dataframe(spark, TURNS_SCHEMA, turns)), template
    )
    actual, masked_texts = decode_conversations(parts, template)
    assert actual == expected
    assert masked_texts == {
        key: [text for role, text in conv_turns if role == "assistant"]
        for key, conv_turns in expected.items()
    }
    assert not any(
        control in row.formatted
        for row in parts.collect()
        for control in template.reserved
    )


def test_splits_large_conversation_into_bounded_parts_despite_duplicate_rows(spark):
    turns = spark.range(6000).selectExpr(
        "if(id < 5000, 0, id) AS conv_id",
        "least(id, 3000) AS turn",
        "'assistant' AS role",
        "string(least(id, 3000)) AS text",
    )
    parts = format_conversations(turns, part_chars=20_000)
    assert parts.selectExpr(
        "max(size(loss_spans)) < 80", "count_if(is_whole)"
    ).first() == (True, 1000)
    assert decode_conversations(parts, ChatTemplate())[1][0] == [
        str(min(i, 3000)) for i in range(5000)
    ]


def test_concatenated_parts_match_unsplit_conversation(spark):
    rng = random.Random(2)
    roles = ["assistant", "assistant", "assistant", "user", None]
    sizes = [0, 5, 50, 3000]
    records = [
        (conv_id, turn, rng.choice(roles), "é" * rng.choice(sizes))
        for conv_id in (None, 1)
        for turn in range(80)
    ]
    turns = make_dataframe(
        spark, TURNS_SCHEMA, [*records, *[(1, None, "assistant", "again")] * 20]
    )
    parts = sorted(
        format_conversations(turns, part_chars=1000).collect(), key=lambda row: row.part
    )
    for unsplit in format_conversations(turns).collect():
        text, n_messages, spans = "", 0, []
        for part in (row for row in parts if row.conv_id == unsplit.conv_id):
            spans += [(len(text) + start, length) for start, length in part.loss_spans]
            text, n_messages = text + part.formatted, n_messages + part.n_messages
        assert unsplit.is_whole and (n_messages, text, spans) == (
            unsplit.n_messages,
            unsplit.formatted,
            unsplit.loss_spans,
        )
    assert len(parts) > 50


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(make_dataframe(spark, TURNS_SCHEMA, [])).collect() == []


@pytest.mark.parametrize(
    "markers",
    [
        ("<a>", "<a>", "<b>"),
        ("<<a>", "<b>", "<c>"),
        ("", "<b>", "<c>"),
        ("#a", "<b>", "<c>"),
    ],
)
def test_rejects_markers_that_cannot_be_escaped_safely(markers):
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(*markers)


def test_digests_match_source_turns_regardless_of_part_size(spark):
    rng = random.Random(3)
    speakers = rng.choices(["user", "assistant", "", "two\nlines"], k=40)
    roles = [role for role in speakers for _ in range(rng.randint(1, 9))]
    turns = [
        (conv_id, turn, role, f"<s>é{turn}")
        for conv_id in (None, 1)
        for turn, role in enumerate(roles)
    ]
    turns += [(2, 0, "assistant", "short")]

    def compute_expected_digests(conv_id):
        lines = [
            f"{role}\n{text}\n"
            for turn_conv_id, _, role, text in turns
            if turn_conv_id == conv_id
        ]
        masked_text = "".join(
            text
            for turn_conv_id, _, role, text in turns
            if turn_conv_id == conv_id and role == "assistant"
        )
        turns_digest, masked_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in ("".join(lines), masked_text)
        )
        return conv_id, len(lines), turns_digest, len(masked_text), masked_digest

    df = make_dataframe(spark, TURNS_SCHEMA, turns)
    split_digests, unsplit_digests = (
        rows(digest_conversations(format_conversations(df, part_chars=size)))
        for size in (600, 10**6)
    )
    assert split_digests == unsplit_digests and [row[:5] for row in split_digests] == [
        compute_expected_digests(conv_id) for conv_id in (None, 1, 2)
    ]
