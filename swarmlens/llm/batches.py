"""Task-side helpers shared by the operators: size-bounded text slicing and array-based tokenization."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swarmlens.llm.corpus import null_to_empty
from swarmlens.workspace import default_partition_count

# Maps complete texts to named output columns, each with one value per text.
MeasureFn = Callable[..., dict[str, Sequence]]
# Maps rows with complete texts to new rows, returned as source row indices and named output columns.
ExpandFn = Callable[[pa.RecordBatch], tuple[np.ndarray, dict[str, Sequence]]]

SLICE_BYTES = 3 * 2**20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_DECODE_BATCH_SIZE = 256
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(null_to_empty("text")).alias("text")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to roughly one slice, unless the session already configures a batch size.

    Each batch has several off-heap copies across the JVM and Python, and Spark's default is twenty times as large.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, SLICE_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS. Spark's idle Python workers would otherwise stay at their peak memory usage."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    with suppress(OSError, AttributeError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Slice a batch at text boundaries, so memory usage scales with :data:`SLICE_BYTES` or the longest text."""
    return (texts[bounds] for bounds in _compute_slice_bounds(texts))


def measure_text(
    measure_factory: Callable[[], MeasureFn], schema: str, *extra_cols: str
) -> Column:
    """Compute a struct of measurements of ``text``. Each task calls ``measure_factory`` once to build its function.

    That function receives the texts, followed by the values of ``extra_cols``.
    """
    limit_arrow_batch_size(SparkSession.active())
    spark_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(spark_schema))

    def compute_measurements(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        measure_fn = measure_factory()
        for batch in batches:
            for bounds in _compute_slice_bounds(batch.field("text")):
                columns = measure_fn(*batch[bounds].flatten())
                arrays = [pa.array(columns[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        del measure_fn
        release_memory()

    # Marked nondeterministic only to stop the optimizer from inlining the UDF into filters and evaluating it twice.
    return F.arrow_udf(compute_measurements, spark_schema).asNondeterministic()(
        F.struct(sanitize_text(), *extra_cols)
    )


def expand_texts(
    df: DataFrame, passthrough_col: str, expand_fn: ExpandFn, schema: str
) -> DataFrame:
    """Flat-map each row with a ``text`` to rows containing ``passthrough_col`` and the columns of ``schema``."""
    limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(spark_schema))

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bounds in _compute_slice_bounds(batch["text"]):
                source_indices, columns = expand_fn(batch[bounds])
                arrays = {
                    field.name: pa.array(columns[field.name], field.type)
                    for field in fields
                }
                yield pa.record_batch(
                    {
                        passthrough_col: batch[bounds][passthrough_col].take(
                            source_indices
                        ),
                        **arrays,
                    }
                )
        release_memory()

    return df.withColumn("text", sanitize_text()).mapInArrow(
        expand_partition, StructType([df.schema[passthrough_col], *spark_schema])
    )


def map_rows(
    df: DataFrame, map_fn: Callable[[Iterator[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream the rows of each partition through ``map_fn``, which yields rows of the given schema."""
    limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for output_rows in _batch_rows_by_size(map_fn(_decode_batches(batches))):
            yield pa.record_batch(
                [list(column) for column in zip(*output_rows)], schema=arrow_schema
            )

    return df.mapInArrow(map_partition, spark_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    map_fn: Callable[[Iterator[dict]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each group through ``map_fn``. Unlike ``applyInArrow``, many small groups share one Arrow batch."""
    get_key = itemgetter(*keys)

    def map_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for _, group in groupby(rows, get_key):
            yield from map_fn(group)

    return map_rows(
        df.repartition(
            default_partition_count(df.sparkSession), *keys
        ).sortWithinPartitions(*keys),
        map_partition,
        schema,
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split on ASCII whitespace and dictionary-encoded, so per-word work runs once on the ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    n_texts: int

    @staticmethod
    def of(texts: pa.Array) -> TokenizedTexts:
        tokens = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_nonempty).dictionary_encode()
        text_indices = pc.list_parent_indices(tokens).filter(is_nonempty).to_numpy()
        return TokenizedTexts(
            encoded.dictionary, encoded.indices.to_numpy(), text_indices, len(texts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.bincount(self.owners, minlength=self.n_texts)

    @property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across tasks."""
        vocabulary = self.vocabulary.cast(pa.large_binary()).to_pylist()
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.ids]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one entry per vocabulary word, over the words of each text."""
        return np.bincount(self.owners, values[self.ids], self.n_texts)


def matches(texts: pa.Array, pattern: str) -> np.ndarray:
    """Return a boolean mask of the texts that contain a match for the regex ``pattern``."""
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def count_pairs(
    group_ids: np.ndarray, item_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the group ids, item ids and counts of the distinct pairs, in sorted order. Ids must fit in 31 bits."""
    pairs = np.sort(group_ids.astype(np.int64) << 32 | item_ids)
    starts = find_run_starts(pairs)
    return (
        pairs[starts] >> 32,
        pairs[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(pairs)),
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * _ODD_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def _compute_slice_bounds(texts: pa.Array) -> list[slice]:
    sizes = pc.binary_length(texts).to_numpy()
    split_points = (
        np.flatnonzero(
            np.diff((np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES)
        )
        + 1
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _DECODE_BATCH_SIZE):
            yield from batch.slice(start, _DECODE_BATCH_SIZE).to_pylist()


def _batch_rows_by_size(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, estimated_bytes = [], 0
    for row in rows:
        batch.append(row)
        estimated_bytes += sum(
            len(value) if isinstance(value, bytes | str) else 32 for value in row
        )
        if estimated_bytes >= SLICE_BYTES:
            yield batch
            batch, estimated_bytes = [], 0
    if batch:
        yield batch
