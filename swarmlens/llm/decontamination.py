"""Detects benchmark contamination in training documents by searching a positional index for benchmark n-grams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.llm.corpus import KeepColumns, join_lookup, materialize_with_size
from swarmlens.llm.positional_index import PositionalIndex, tokenize_for_index
from swarmlens.operators.joins import attach
from swarmlens.workspace import materialize


def find_leaks(
    index: PositionalIndex, benchmark_df: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Return ``doc, item_id, start, length, exact`` for each n-gram match of a benchmark item ``item_id, text``.

    Each n-gram is ``window`` consecutive words, or the whole item if it is shorter. N-grams are deduplicated, so one
    shared by many items, such as a common instruction, is searched only once.
    """
    starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    ).alias("start")
    ngrams_df = (
        benchmark_df.select("item_id", tokenize_for_index("text").alias("words"))
        .select("*", starts)
        .select("item_id", F.slice("words", "start", window).alias("words"))
    )
    phrases_df = materialize(
        ngrams_df.select("words")
        .distinct()
        .withColumn("phrase", F.monotonically_increasing_id())
    )
    phrase_items = materialize_with_size(
        attach(ngrams_df, phrases_df, ["words"]).select("phrase", "item_id").distinct()
    )
    matches_df = join_lookup(
        index.search(phrases_df, slop),
        phrase_items.rows,
        phrase_items.metrics["bytes"],
        ["phrase"],
    )
    return matches_df.select("doc", "item_id", "start", "length", "exact")


def measure_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    window: int = 10,
    slop: int = 2,
    full_index: bool = True,
    keep: KeepColumns = ("doc_id",),
) -> DataFrame:
    """Return ``<keep>, n_words, n_hit, item_ids, near_item_ids, contaminated`` for each document's full ``text``.

    ``n_hit`` counts the words covered by any exact n-gram match, and ``item_ids`` is the sorted list of those items.
    ``near_item_ids`` lists items that match only with ``slop``; these don't mark a document as ``contaminated``.
    If ``full_index`` is false, only the benchmark vocabulary is indexed, which gives the same result at lower cost.

    Null or empty documents and items have no words and never match. Rows are measured independently, so ids may be
    null or duplicated. Duplicate items count once, and items with a null id count toward ``n_hit`` but aren't listed.
    Empty input produces empty output, an empty benchmark flags no documents, and other columns are ignored.
    """
    vocabulary_df = (
        None
        if full_index
        else benchmark_df.select(F.explode(tokenize_for_index("text")).alias("word"))
    )
    index = PositionalIndex(docs_df, keep, vocabulary_df)
    hit_position = F.expr(
        "explode_outer(if(exact, sequence(start, start + length - 1), NULL)) AS hit"
    )
    doc_matches_df = (
        find_leaks(index, benchmark_df, window, slop)
        .select("doc", "item_id", "exact", hit_position)
        .groupBy("doc")
        .agg(
            F.expr("bigint(size(collect_set(hit))) AS n_hit"),
            F.expr("sort_array(collect_set(item_id) FILTER (WHERE exact)) AS item_ids"),
            F.expr("sort_array(collect_set(item_id)) AS matching_ids"),
        )
    )
    report_df = materialize(
        index.documents.join(doc_matches_df, "doc", "left").selectExpr(
            "row",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(array_except(matching_ids, item_ids), array()) AS near_item_ids",
            "coalesce(n_hit, 0) > 0 AS contaminated",
        )
    )
    index.discard()
    return report_df.select("row.*", *report_df.columns[1:])
