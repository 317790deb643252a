"""Tests for token counts, checked against a reference Viterbi search and SentencePiece's unigram encoder."""

import random
import struct

import pytest

from swarmlens.llm.queries import unigram_token_counts
from swarmlens.llm.token_counts import (
    STANDARD_VOCABULARY,
    ForwardTrie,
    UnigramModel,
    count_tokens,
)
from swarmlens.llm.vocabularies import Vocabulary
from tests.llm.made_up_text import (
    EDGE_CASE_TEXTS,
    documents,
    needs_vocabularies,
    generate_prose,
    with_clashing_columns,
)
from tests.support import get_final_plan, rows, require_sample_folder


def make_synthetic_vocabulary() -> Vocabulary:
    """Build a synthetic unigram model with byte fallback, serialized as a protocol buffer."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    rng = random.Random(0)
    texts = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abé", k=rng.randint(2, 5)))
        for _ in range(120)
    }
    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    pieces += [
        encode_piece(text, -rng.uniform(2, 9), 1)
        for text in sorted({"▁", "a", "b", "é", *texts})
    ]
    byte_fallback_unigram_spec = encode_field(2, b"\x18\x01\x98\x02\x01")
    keep_whitespace_spec = encode_field(3, b"\x20\x00")
    return Vocabulary(
        "handmade.model",
        b"".join(pieces) + byte_fallback_unigram_spec + keep_whitespace_spec,
    )


def reference_viterbi(model: UnigramModel, text: str) -> tuple[int, float]:
    best = [(0.0, 0)]
    for end, char in enumerate(text, 1):
        starts = [
            start
            for start in range(max(end - 20, 0), end)
            if text[start:end] in model.scores
        ]
        candidates = [
            (best[start][0] + model.scores[text[start:end]], best[start][1] + 1)
            for start in starts
        ]
        if char not in model.scores:
            candidates.append(
                (best[-1][0] + model.unknown_score, best[-1][1] + len(char.encode()))
            )
        best.append(max(candidates))
    return best[-1][1], best[-1][0]


@pytest.mark.parametrize("tasks", [1, 20])
def test_unigram_counts_match_sentencepiece(spark, tasks):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aaabbbéé  \n漢", k=length)) for length in range(150)
    ] + ["abé" * 100, "ab漢é" * 100]
    vocabulary = make_synthetic_vocabulary()
    counts_df = count_tokens(documents(spark, texts).repartition(tasks), vocabulary)
    expected = map(len, vocabulary.sentencepiece().encode(texts))
    assert rows(counts_df.select("doc_id", "n_tokens")) == list(enumerate(expected))


def test_shared_prefix_is_scored_once():
    model = UnigramModel(make_synthetic_vocabulary())
    pre_tokens = ["▁abab", "▁abba", "▁ab"]
    trie = ForwardTrie(model, pre_tokens)
    assert trie.n_nodes == 1 + len("▁abab") + len("ba")
    assert list(zip(trie.scores, trie.counts)) == [
        model.segment_alone(pre_token) for pre_token in pre_tokens
    ]


@needs_vocabularies
def test_edge_cases_match_full_text_viterbi(spark):
    vocabulary = Vocabulary.load(STANDARD_VOCABULARY)
    model = UnigramModel(vocabulary)
    normalize = vocabulary.sentencepiece().normalize
    docs = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(random.Random(2), 500, "bb")]),
        (99, "a  b"),
        (99, "a  b"),
    ]
    counts_df = count_tokens(with_clashing_columns(documents(spark, docs)))
    for (doc_id, text), row in zip(
        docs, rows(counts_df.drop("n_pre_tokens")), strict=True
    ):
        n_tokens, log_probability = reference_viterbi(model, normalize(text or ""))
        assert row == (doc_id, n_tokens, pytest.approx(log_probability))
    assert "Exchange" not in get_final_plan(counts_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(documents(spark, []), make_synthetic_vocabulary()).collect() == []
    )


@needs_vocabularies
def test_sample_data_counts_match_reference(spark):
    folder = require_sample_folder("sf0.001")
    vocabulary = Vocabulary.load(STANDARD_VOCABULARY)
    model = UnigramModel(vocabulary)
    normalize = vocabulary.sentencepiece().normalize
    docs = rows(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    )
    expected = [
        (doc_id, reference_viterbi(model, normalize(text))[0]) for doc_id, text in docs
    ]
    assert (
        rows(unigram_token_counts(spark, folder).select("doc_id", "n_tokens"))
        == expected
    )
