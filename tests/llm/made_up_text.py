"""Test document generators. All languages and texts are synthetic."""

import base64
import os
import random

import pytest
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.made_up import make_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, toxic int"
BENCHMARK_SCHEMA = "item_id bigint, text string"

SYLLABLES = {
    "aa": "ka ki ko ta te to na ni mu ra shi yo wa se".split(),
    "bb": "ber gen sch ung ein ver lich ach st en te kr".split(),
    "cc": "eau ré oi que ment ou è an le ier tion ch".split(),
    "dd": "ка ло ми ст ов ни пр ед ра ть ен ско".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two words",
    "12345 !!! ...",
    "no break here \x1c\x85 nor\x00here",
    "ÉCOLE École école İstanbul \U0001f30d\U0001f30d 漢字かな",
    "x" * 100_000,
    "again and " * 20_000,
]

# Output and intermediate column names used by the operators, for testing name collisions.
CLASHING_NAMES = (
    "row document kept reason score predicted label draw words term doc node copies rate topic n_tokens n_words "
    "component_id contaminated payload content original entry part family profile verdict guess counts _key_hash "
    "starts stops cut symbol n code form root tree key digest position leaf proof gap axis_0 axis_0_factor"
).split()

needs_vocabularies = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR isn't set"
)


def get_reference_encoder(vocabulary):
    """Return the underlying tokenizer library's function for encoding text as token IDs."""
    if vocabulary.name.endswith(".model"):
        return vocabulary.sentencepiece().encode
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.content.splitlines())
    }
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_prose(rng: random.Random, count: int, lang: str = "aa") -> str:
    """Generate ``count`` random words with punctuation and line breaks."""
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 2, 1])[0]
        for word in words(rng, count, lang)
    )


def documents(spark, texts, lang: str = "aa") -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` pairs or plain texts, which use their index as the ID."""
    pairs = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    return make_dataframe(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, lang, "web", text and len(text) or None)
            for doc_id, text in pairs
        ],
    )


def with_clashing_columns(df: DataFrame, but=()) -> DataFrame:
    return df.select(
        "*", *(F.lit("clash").alias(name) for name in CLASHING_NAMES if name not in but)
    )
