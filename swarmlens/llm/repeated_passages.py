"""Deduplicate passages across documents using recompression, keeping the earliest occurrence.

1. Recompression anchors every word window at a high-level symbol shared by identical windows. Consecutive windows
   with the same anchor form a segment, and the task that reads the text emits only segments.
2. If a symbol anchors only one segment in the corpus, none of its windows are duplicates. This resolves most text.
3. Segments with the same symbol and the same words are exact duplicates. This resolves the interior of long repeats
   with one partial aggregate, regardless of the number of copies.
4. If a symbol occurs in different contexts, such as at the boundaries of a repeat, the first occurrence of each
   distinct segment is compared window by window.

No step pairs documents or collects all copies of a passage, so a passage can occur in any fraction of the corpus.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.llm.batches import (
    TokenizedTexts,
    expand_texts,
    measure_text,
    concat_ranges,
    find_run_starts,
)
from swarmlens.llm.corpus import (
    KeepColumns,
    among,
    document_key,
    join_lookup,
    materialize_with_size,
)
from swarmlens.llm.recompression import window_anchors
from swarmlens.operators.joins import attach, prevent_broadcast
from swarmlens.workspace import Stored, write_scratch_table

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def remove_repeated_passages(
    docs: DataFrame, *, window: int = 50, keep: KeepColumns = ("doc_id",)
) -> DataFrame:
    """Return ``<keep>, text, n_words, n_removed, removed`` for each ``doc_id, text`` row, with repeats removed.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it is part of
    ``window`` consecutive words that also occur in a document with a smaller id. Matching uses the original input, so
    the first copy of a passage is kept. ``removed`` lists the zero-based ``start`` and the ``length`` of each removed
    span, in words. Each span is removed from ``text`` with its trailing whitespace, and the rest is unchanged.
    Passages are compared by two 64-bit hashes.

    A null text stays null and has no words. Texts shorter than the window are unchanged, and very long texts are
    searched in full. Repeats within one text or between rows with the same id are kept; duplicate rows get the same
    result. Rows with a null id sort last. Empty input produces empty output, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs a word")
    repeats = _find_repeated_windows(docs.select("doc_id", "text"), window)
    keyed_docs = docs.select(
        document_key(), F.struct(*keep).alias("row"), F.col("text").cast("string")
    )
    removal_col = measure_text(
        lambda: partial(_remove_windows, window),
        "rest string, n_words bigint, n_removed bigint, removed array<struct<start: int, length: int>>",
        "starts",
        "stops",
    )
    result = join_lookup(
        keyed_docs, repeats.rows, repeats.metrics["bytes"], ["document"], "left"
    ).withColumn("cut", removal_col)
    return result.selectExpr(
        "row.*",
        "coalesce(cut.rest, text) AS text",
        "cut.n_words",
        "cut.n_removed",
        "cut.removed",
    )


def _find_repeated_windows(docs: DataFrame, window: int) -> Stored:
    """Return ``document, starts, stops``: the position ranges of windows that also occur in an earlier document."""
    keyed_docs = docs.select(document_key(), "text")
    schema = "symbol bigint, content bigint, start int, stop int"
    segments = write_scratch_table(
        expand_texts(keyed_docs, "document", partial(_extract_segments, window), schema)
    )

    content_varies = (F.min("content") < F.max("content")).alias("varies")
    symbol_stats = segments.rows.groupBy("symbol").agg(
        F.count("*").alias("uses"), content_varies
    )
    shared_symbols = prevent_broadcast(symbol_stats.filter("uses > 1").drop("uses"))
    segments = write_scratch_table(
        attach(segments.rows, shared_symbols, ["symbol"]), replaces=segments
    )
    segments = write_scratch_table(
        _flag_repeated_segments(segments.rows), replaces=segments
    )

    candidates = segments.rows.filter("varies AND NOT is_repeat")
    doc_segments = candidates.groupBy("document").agg(
        F.collect_set(F.struct("symbol", "start", "stop")).alias("segments")
    )
    candidate_docs = attach(
        among(docs, candidates).select(document_key(), "text"),
        doc_segments,
        ["document"],
    )
    windows = write_scratch_table(
        expand_texts(
            candidate_docs, "document", partial(_split_into_windows, window), schema
        )
    )

    repeats = (
        segments.rows.drop("varies")
        .unionByName(_flag_repeated_segments(windows.rows))
        .filter("is_repeat")
    )
    bounds = repeats.groupBy("document").agg(
        F.collect_set("start").alias("starts"), F.collect_set("stop").alias("stops")
    )
    # The ranges never overlap, so adjacent ones can be merged by dropping their shared endpoints.
    merged_ranges = materialize_with_size(
        bounds.selectExpr(
            "document",
            "sort_array(array_except(starts, stops)) AS starts",
            "sort_array(array_except(stops, starts)) AS stops",
        )
    )
    segments.discard()
    windows.discard()
    return merged_ranges


def _flag_repeated_segments(segments: DataFrame) -> DataFrame:
    """Add ``is_repeat``: whether a document with a smaller id has a segment with the same symbol and content."""
    first_seen = segments.groupBy("symbol", "content").agg(
        F.min("document.doc_id").alias("first"), F.count("*").alias("n")
    )
    joined = attach(
        segments,
        prevent_broadcast(first_seen.filter("n > 1").drop("n")),
        ["symbol", "content"],
        "left",
    )
    return joined.withColumn(
        "is_repeat", F.expr("first IS NOT NULL AND NOT document.doc_id <=> first")
    ).drop("first")


def _extract_segments(
    window: int, rows: pa.RecordBatch
) -> tuple[np.ndarray, dict[str, Sequence]]:
    """Group each text's consecutive windows with the same anchor into segments.

    The texts are concatenated for compression, which is safe because a window's anchor does not depend on its context.
    """
    words = TokenizedTexts.of(rows["text"])
    hashes, counts = words.hashes, words.counts
    offsets = np.cumsum(counts) - counts
    positions = concat_ranges(offsets, np.maximum(counts - window + 1, 0))
    anchors = window_anchors(hashes, window)[positions]
    row_indices = words.owners[positions]
    run_starts = np.union1d(find_run_starts(anchors), find_run_starts(row_indices))
    sizes = np.diff(run_starts, append=len(positions))
    starts = positions[run_starts] - offsets[row_indices[run_starts]]
    return row_indices[run_starts], {
        "symbol": anchors[run_starts].view(np.int64),
        "content": _hash_segments(hashes, positions[run_starts], sizes + window - 1),
        "start": starts,
        "stop": starts + sizes,
    }


def _split_into_windows(
    window: int, rows: pa.RecordBatch
) -> tuple[np.ndarray, dict[str, Sequence]]:
    """Split each row's ``segments`` into single-window segments."""
    words = TokenizedTexts.of(rows["text"])
    symbols, starts, stops = (
        column.to_numpy() for column in rows["segments"].flatten().flatten()
    )
    row_indices = np.repeat(
        pc.list_parent_indices(rows["segments"]).to_numpy(), stops - starts
    )
    positions = concat_ranges(starts, stops - starts)
    offsets = np.cumsum(words.counts) - words.counts
    return row_indices, {
        "symbol": np.repeat(symbols, stops - starts),
        "content": _hash_segments(
            words.hashes, offsets[row_indices] + positions, window
        ),
        "start": positions,
        "stop": positions + 1,
    }


def _hash_segments(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a content hash for each segment from its word hashes."""
    segments = map(
        memoryview(hashes).__getitem__,
        map(slice, starts.tolist(), (starts + lengths).tolist()),
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, segments), np.uint64, len(starts)
    ).view(np.int64)


def _remove_windows(
    window: int, texts: pa.Array, starts: pa.Array, stops: pa.Array
) -> dict[str, Sequence]:
    """Remove the given window ranges. ``rest`` is null for unchanged texts to avoid sending them back to the JVM."""
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    spans_per_text = [
        _windows_to_word_spans(*bounds, window) if bounds[0] else []
        for bounds in zip(starts.to_pylist(), stops.to_pylist())
    ]
    return {
        "rest": [
            _remove_spans(text, spans) if spans else None
            for text, spans in zip(raw_texts, spans_per_text)
        ],
        "n_words": [len(text.split()) for text in raw_texts],
        "n_removed": [
            sum(stop - start for start, stop in spans) for spans in spans_per_text
        ],
        "removed": [
            [(start, stop - start) for start, stop in spans] for spans in spans_per_text
        ],
    }


def _windows_to_word_spans(
    starts: Sequence[int], stops: Sequence[int], window: int
) -> list[tuple[int, int]]:
    """Convert sorted window ranges to word spans, merging overlapping or adjacent spans."""
    spans: list[tuple[int, int]] = []
    for start, stop in zip(starts, stops):
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, stop + window - 1))
    return spans


def _remove_spans(text: bytes, spans: Sequence[tuple[int, int]]) -> bytes:
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    boundaries = [0, *word_offsets[np.ravel(spans)].tolist(), len(text)]
    return b"".join(
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
