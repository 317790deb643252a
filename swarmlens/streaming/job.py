"""Shared streaming utilities: exactly-once micro-batches, deduplication and running totals."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swarmlens.functions.dates import collect_distinct_dates
from swarmlens.sources.periods import Dates
from swarmlens.sources.versioned import (
    DELETED,
    BucketSpec,
    DatePredicate,
    VersionedTable,
)
from swarmlens.workspace import Stored, repartition_by_keys, write_scratch_table

DEFAULT_BUCKETS = 32


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``out``. Restart with the same path to resume.

    Batch n reads the table snapshots before version n and commits its changes as version n. Replays after an
    interruption are therefore idempotent: they compute the same changes and skip tables that already have them.

    The streaming query itself is stateless. Job state is stored in tables partitioned by date or key bucket, so
    rows are fully counted however late they arrive, and a batch's cost depends only on the partitions it touches.

    Without a trigger ``interval`` such as ``"5 minutes"``, the query processes all available input and stops.
    """

    def __init__(self, spark: SparkSession, out: str, *, interval: str | None = None):
        self._spark = spark
        self._out = out
        self._interval = interval

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    @abstractmethod
    def _apply(self, batch: Stored, version: int) -> None:
        """Commit one batch's changes. If the batch has a date column, its metrics include the distinct ``dates``."""

    def _table(
        self, name: str, schema: str, *key: str, buckets: BucketSpec | None = None
    ) -> VersionedTable:
        return VersionedTable(
            self._spark, f"{self._out}/{name}", schema, key, buckets=buckets
        )

    def _start(self, stream_df: DataFrame) -> StreamingQuery:
        trigger = (
            {"processingTime": self._interval}
            if self._interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self._out}/checkpoint"
        )
        return writer.foreachBatch(self._on_batch).trigger(**trigger).start()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        date_metrics = (
            {"dates": collect_distinct_dates()} if "date" in batch_df.columns else {}
        )
        # Read the batch back in the main session, because the streaming session may have adaptive query
        # execution disabled, which also disables skew handling.
        batch = write_scratch_table(
            batch_df, count=F.count("*"), **date_metrics
        ).in_session(self._spark)
        if batch.metrics["count"]:
            self._apply(batch, batch_id)
        batch.discard()


def build_date_predicate(batch: Stored) -> DatePredicate:
    """Return a predicate that tests whether a date occurs in ``batch``."""
    dates = Dates(batch.metrics["dates"])
    return lambda date: date in dates


def insert_unseen_rows(
    table: VersionedTable, df: DataFrame, batch: Stored, version: int
) -> DataFrame:
    """Insert and return the distinct rows of ``df`` that aren't in ``table`` yet. Rows must not contain nulls.

    Rows are repartitioned first, as deduplicating before the shuffle needs a hash table as large as a task's input.
    """
    existing_df = table.read(version, dates=build_date_predicate(batch))
    table.commit(
        version,
        filter_new_rows(
            repartition_by_keys(
                union_with_new_flag(existing_df, df), *existing_df.columns
            )
        ),
    )
    return table.added_by(version, build_date_predicate(batch))


def filter_new_rows(df: DataFrame) -> DataFrame:
    """Deduplicate ``df``, keeping only rows for which every occurrence is flagged ``is_new``."""
    distinct_df = df.groupBy(*df.drop("is_new").columns).agg(
        F.bool_and("is_new").alias("is_new")
    )
    return distinct_df.filter("is_new").drop("is_new")


def union_with_new_flag(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Union both inputs using the columns of ``existing_df``, with an ``is_new`` flag marking incoming rows."""
    return existing_df.withColumn("is_new", F.lit(False)).union(
        incoming_df.select(*existing_df.columns, F.lit(True))
    )


def upsert_increments(
    table: VersionedTable,
    increments_df: DataFrame,
    dates: DatePredicate,
    version: int,
    delete_if: str = "false",
) -> None:
    """Add ``increments_df`` (one row per key) to the table's totals, deleting updated rows that match ``delete_if``."""
    existing_df = table.read(version, dates=dates)
    aliases = {
        name: f"_known_{name}" for name in existing_df.columns if name not in table.key
    }
    # Both sides were already grouped by the join key, so the join needs no extra shuffle.
    joined_df = increments_df.join(
        existing_df.withColumnsRenamed(aliases).hint("merge"), table.key, "left"
    )
    totals_df = joined_df.withColumns(
        {
            name: F.col(name) + F.coalesce(alias, F.lit(0))
            for name, alias in aliases.items()
        }
    )
    table.commit(version, totals_df.withColumn(DELETED, F.expr(delete_if)))
