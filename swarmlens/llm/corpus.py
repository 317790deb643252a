"""Spark-side helpers shared by the operators: document keys, bounded sampling and size-aware joins."""

import json
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from swarmlens.functions.sampling import uniform
from swarmlens.operators.joins import attach
from swarmlens.workspace import Stored, write_scratch_table

# Input columns or expressions that an operator passes through as the leading columns of its output.
KeepColumns = Sequence[Column | str]

# Broadcast threshold for the measured size of a lookup table. Larger tables use a shuffle join.
BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_HASHED_ROW = 48


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def literal_rows(rows: Sequence[dict], schema: str) -> Column:
    """Build a literal array of structs."""
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")


def literal_table(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """Build a small DataFrame inlined in the query plan, so reading it doesn't start a Python worker."""
    return spark.range(0, 1, 1, 1).select(F.inline(literal_rows(rows, schema)))


def null_to_empty(column: str) -> Column:
    """Cast a column to string and replace nulls with empty strings."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only the ASCII letters in ``text``."""
    # lower() is much faster than translate(), and equivalent for ASCII-only text.
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def document_key() -> Column:
    """Build the ``document`` join key, which distinguishes texts even when ``doc_id`` is null or duplicated."""
    return F.struct(
        "doc_id", F.xxhash64(null_to_empty("text")).alias("text_hash")
    ).alias("document")


def held_out() -> Column:
    """Return whether a row is in the holdout set, which is never trained on: a quarter of the ids, plus null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True)
    )


def materialize_with_size(rows: DataFrame) -> Stored:
    """Materialize ``rows`` and record their estimated hash table size in the ``bytes`` metric."""
    size = _BYTES_PER_HASHED_ROW + F.octet_length(
        F.struct(*rows.columns).cast("string")
    )
    return write_scratch_table(rows, bytes=F.coalesce(F.sum(size), F.lit(0)))


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    lookup_bytes: int,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table of at most ``lookup_bytes``, by broadcast if it's small, else by a skew-aware shuffle."""
    if lookup_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), [*join_keys], how)
    return attach(rows, lookup_df, join_keys, how)


def among(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` whose :func:`document_key` is in ``keys_df``, with columns unchanged."""
    return _filter_by_key(docs_df, keys_df, "left_semi")


def exclude_documents(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` whose :func:`document_key` is not in ``keys_df``, with columns unchanged."""
    return _filter_by_key(docs_df, keys_df, "left_anti")


def sample_per_label(
    rows: DataFrame, size: int, key: Column, max_labels: int
) -> DataFrame:
    """Sample up to ``size`` rows per non-null ``label`` by hashing ``key``, adding the sampling value as ``draw``.

    Rows are pre-filtered map-side to slightly more than the sample size, so no task receives an entire class.
    """
    label_counts = (
        rows.dropna(subset="label")
        .groupBy("label")
        .count()
        .limit(max_labels + 1)
        .collect()
    )
    if len(label_counts) > max_labels:
        raise ValueError(f"there are more than {max_labels} labels")
    fraction = F.lit(0.0)
    if label_counts:
        fractions = [(1.2 * size + 20) / count for _, count in label_counts]
        fraction = F.try_element_at(
            F.map_from_arrays(
                F.lit([label for label, _ in label_counts]), F.lit(fractions)
            ),
            "label",
        )
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    candidates_df = rows.withColumn("draw", uniform(key)).filter(
        F.col("draw") < fraction
    )
    return (
        candidates_df.withColumn("_rank", rank)
        .filter(F.col("_rank") <= size)
        .drop("_rank")
    )


def collect_examples(sample_df: DataFrame, max_chars: int) -> tuple[list[str], list]:
    """Collect a sample's distinct texts and their labels, within a budget of ``max_chars`` characters per label.

    Texts are included in full while they fit. A text that exceeds the budget on its own sorts last and is truncated
    to the remaining budget.
    """
    texts_df = (
        sample_df.filter(F.length("text") > 0)
        .groupBy("label", "text")
        .agg(F.min("draw").alias("draw"))
    )
    is_oversized = F.length("text") > max_chars
    cumulative_chars = F.sum(F.length("text")).over(
        Window.partitionBy("label").orderBy(is_oversized, "draw", "text")
    )
    with_budget_df = texts_df.withColumn(
        "room", max_chars - cumulative_chars + F.length("text")
    )
    selected_df = with_budget_df.filter(
        F.col("room") >= F.when(is_oversized, 1).otherwise(F.length("text"))
    )
    examples = sorted(
        selected_df.selectExpr(
            "draw", "make_valid_utf8(left(text, int(room))) AS text", "label"
        ).collect()
    )
    return [row.text for row in examples], [row.label for row in examples]


def sample_by_bytes(
    rows: DataFrame, draw: Column, size: Column, max_bytes: int
) -> list[Row]:
    """Collect the rows with the smallest ``draw``, a value in [0, 1), up to a total ``size`` of ``max_bytes``.

    Rows are pre-filtered map-side to slightly more than the sample size, then deduplicated by ``draw``.
    """
    sized_df = rows.select(
        F.struct("*").alias("row"),
        draw.alias("draw"),
        (size + _BYTES_PER_HASHED_ROW).alias("size"),
    )
    total_bytes = sized_df.agg(F.sum("size")).first()[0] or 1
    candidates_df = sized_df.filter(F.col("draw") < 1.2 * max_bytes / total_bytes)
    deduplicated_df = candidates_df.groupBy("draw").agg(
        F.min(F.struct("size", "row")).alias("one")
    )
    cumulative_bytes = F.sum("one.size").over(Window.orderBy("draw"))
    selected_df = (
        deduplicated_df.withColumn("so_far", cumulative_bytes)
        .filter(F.col("so_far") <= max_bytes)
        .select("draw", "one.row")
    )
    return [row for _, row in sorted(selected_df.collect())]


def _filter_by_key(docs_df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    stored_keys = materialize_with_size(keys_df.select("document").distinct())
    keyed_docs_df = docs_df.select(document_key(), F.struct("*").alias("row"))
    return join_lookup(
        keyed_docs_df, stored_keys.rows, stored_keys.metrics["bytes"], ["document"], how
    ).select("row.*")
