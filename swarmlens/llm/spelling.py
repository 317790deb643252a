"""Group spelling variants of a word, such as typos, under the most frequent spelling.

Words at edit distance 1 are found without an all-pairs comparison. Letters are hashed to a few symbols, the full
one-edit neighbourhood of each reduced word is joined with the reduced vocabulary, and the candidate pairs are verified
against the original words. Every step operates on distinct words, so frequent words do not become hot keys.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.llm.batches import expand_texts, measure_text
from swarmlens.llm.corpus import KeepColumns, ascii_lower, null_to_empty
from swarmlens.llm.reduced_alphabet import ReducedWords
from swarmlens.operators.joins import attach, prevent_broadcast
from swarmlens.workspace import Stored, write_scratch_table

# Character class for Latin-1 letters.
LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"

# The bitmap filter for the reduced vocabulary uses roughly this many bits per word, capped at 16 MB.
_BITS_PER_WORD = 64
_MAX_BITMAP_BITS = 27
# Spark builds bitmaps in pages of 2 ** 15 bits.
_PAGE_BITS = 15


def extract_words(
    docs: DataFrame, letters: str = LATIN_LETTERS, keep: KeepColumns = ("doc_id",)
) -> DataFrame:
    """Return ``<keep>, word`` for each run of ``letters`` in the full ``text``, after ASCII lowercasing.

    Null or empty texts produce no rows, input rows are not deduplicated, and other columns are ignored.
    """
    words = F.regexp_extract_all(
        ascii_lower(null_to_empty("text")), F.lit(f"{letters}+"), 0
    )
    return docs.select(*keep, F.explode(words).alias("word"))


def group_spellings(
    occurrences: DataFrame,
    *,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    n_symbols: int = 8,
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` for each distinct ``word``, given one row per occurrence.

    Only words with at least ``min_length`` code points and a count ``n >= min_count`` are included. ``n_near`` counts
    the neighbours at edit distance 1. The most frequent neighbour is the word's ``form``, with count ``form_n``, if it
    is at least ``dominance`` times as frequent as the word; otherwise both are null. ``root`` is found by following
    ``form`` links transitively.

    Frequency ties go to the first neighbour in code point order, and the ``dominance`` threshold is inclusive. Nulls
    are dropped, there is no maximum word length, empty input produces empty output, and other columns are ignored.
    """
    if dominance <= 1:
        raise ValueError("a form must be more frequent than its variants")
    eligible_words = occurrences.filter(F.length("word") >= min_length)
    vocabulary = write_scratch_table(
        eligible_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )
    neighbour_stats = (
        find_one_edit_pairs(vocabulary.rows, n_symbols)
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.expr("min(named_struct('rarity', -near.n, 'word', near.word)) AS best"),
        )
    )
    dominant_form = F.when(
        -F.col("best.rarity") >= dominance * F.col("n"), F.col("best")
    )
    variants = vocabulary.rows.join(neighbour_stats, "word", "left").select(
        "word",
        dominant_form["word"].alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        (-dominant_form["rarity"]).alias("form_n"),
    )
    variants = write_scratch_table(variants, replaces=vocabulary).rows
    with_roots = variants.join(_resolve_roots(variants).rows, "word", "left")
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_one_edit_pairs(vocabulary: DataFrame, n_symbols: int = 8) -> DataFrame:
    """Return ``word, near`` for each pair of words that differ by one inserted, deleted or substituted code point.

    ``vocabulary`` must have one row per ``word``, and ``near`` holds the neighbour's full row. Each pair is returned in
    both directions. ``n_symbols`` does not affect the result: smaller values generate fewer neighbours but more false
    positive candidates.
    """
    if n_symbols < 1:
        raise ValueError("the reduced alphabet needs a symbol")
    hash_col = measure_text(
        lambda: partial(_hash_reduced_words, n_symbols), "code bigint"
    )["code"]
    entries = vocabulary.dropna(subset="word").select(
        F.col("word").alias("text"), F.struct("*").alias("entry")
    )
    reduced_vocab = write_scratch_table(
        entries.select("entry", hash_col.alias("code")), count=F.count("*")
    )

    # Hash collisions between reduced words are rare, but the result must stay correct when they occur.
    query_words = reduced_vocab.rows.select("code", F.col("entry.word").alias("text"))
    probes = expand_texts(
        query_words,
        "code",
        partial(_generate_probes, n_symbols, _build_bitmap_filter(reduced_vocab)),
        "neighbour bigint",
    ).distinct()
    matches = attach(
        probes,
        prevent_broadcast(reduced_vocab.rows.toDF("near", "neighbour")),
        ["neighbour"],
    ).drop("neighbour")
    candidate_pairs = attach(
        matches,
        prevent_broadcast(reduced_vocab.rows.select("entry.word", "code")),
        ["code"],
    )
    return candidate_pairs.filter(
        "word <> near.word AND levenshtein(word, near.word, 1) = 1"
    ).select("word", "near")


def _hash_reduced_words(n_symbols: int, words: pa.Array) -> dict[str, Sequence]:
    return {"code": ReducedWords.of(words, n_symbols).codes.view(np.int64)}


def _build_bitmap_filter(reduced_vocab: Stored) -> Broadcast:
    """Broadcast a bitmap of hash prefixes. Most neighbours are not in the vocabulary and need not be shuffled."""
    prefix_bits = min(
        max((_BITS_PER_WORD * reduced_vocab.metrics["count"]).bit_length(), _PAGE_BITS),
        _MAX_BITMAP_BITS,
    )
    bit_index = F.shiftrightunsigned("code", 64 - prefix_bits)
    bit_positions = reduced_vocab.rows.select(
        F.shiftright(bit_index, _PAGE_BITS).alias("page"),
        (bit_index % 2**_PAGE_BITS).alias("bit"),
    )
    bitmap = np.zeros((2 ** (prefix_bits - _PAGE_BITS), 2**_PAGE_BITS // 8), np.uint8)
    for page, page_bytes in (
        bit_positions.repartition("page")
        .groupBy("page")
        .agg(F.bitmap_construct_agg("bit"))
        .collect()
    ):
        bitmap[page] = np.frombuffer(page_bytes, np.uint8)
    return reduced_vocab.rows.sparkSession.sparkContext.broadcast(bitmap.ravel())


def _generate_probes(
    n_symbols: int, bitmap: Broadcast, rows: pa.RecordBatch
) -> tuple[np.ndarray, dict[str, Sequence]]:
    """Return each reduced word's distinct neighbour hashes that pass the bitmap filter."""
    words = ReducedWords.of(rows["text"], n_symbols)
    shift = np.uint64(64 - (8 * len(bitmap.value) - 1).bit_length())
    row_indices, neighbours = [], []
    for hashes in words.neighbours():
        bit_indices = (hashes >> shift).view(np.int64)
        hits = np.flatnonzero(bitmap.value[bit_indices >> 3] >> (bit_indices & 7) & 1)
        row_indices.append(words.owners[hits])
        neighbours.append(hashes[hits].view(np.int64))
    probes = pa.table(
        {"owner": np.concatenate(row_indices), "neighbour": np.concatenate(neighbours)}
    )
    distinct_probes = probes.group_by(probes.column_names, use_threads=False).aggregate(
        []
    )
    return distinct_probes["owner"].to_numpy(), {
        "neighbour": distinct_probes["neighbour"].to_numpy()
    }


def _resolve_roots(variants: DataFrame) -> Stored:
    """Return ``word, root`` for words with a ``form``. Pointer jumping doubles the distance covered in each pass."""
    pointers = write_scratch_table(
        variants.filter("form IS NOT NULL").selectExpr("word", "form AS root"),
        moved=F.count("*"),
    )
    while pointers.metrics["moved"]:
        current = pointers.rows.select("word", "root")
        joined = attach(current, current.toDF("root", "beyond"), ["root"], "left")
        updated = joined.selectExpr(
            "word", "coalesce(beyond, root) AS root", "beyond IS NOT NULL AS has_moved"
        )
        pointers = write_scratch_table(
            updated, replaces=pointers, moved=F.count_if("has_moved")
        )
    return pointers
