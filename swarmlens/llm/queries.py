"""Queries that run the corpus operators with their standard settings on a folder of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swarmlens.llm.corpus import KeepColumns, held_out, null_to_empty, read_table
from swarmlens.llm.decontamination import measure_contamination
from swarmlens.llm.fertility import evaluate_quality
from swarmlens.llm.jaccard_join import near_duplicate_groups
from swarmlens.llm.language_id import fit_language_model, identify_language
from swarmlens.llm.licenses import fit_licenses, scan_licenses
from swarmlens.llm.mixing import mix_documents
from swarmlens.llm.repeated_passages import remove_repeated_passages
from swarmlens.llm.token_counts import count_tokens
from swarmlens.llm.toxicity import fit_toxicity, score_toxicity
from swarmlens.llm.warc import read_archives, write_archives
from swarmlens.workspace import new_scratch_path


def tokenizer_fertility(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, tokenizer fertility and whether it passes the quality filters."""
    return evaluate_quality(read_table(spark, folder, "documents"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens using the most likely segmentation."""
    return count_tokens(read_table(spark, folder, "documents"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each record's metadata."""
    archive_path = new_scratch_path(spark, "archive")
    write_archives(read_table(spark, folder, "pages"), archive_path)
    return read_archives(spark, archive_path).drop("url", "payload")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% holdout set."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out()))
    return score_toxicity(docs, model, keep=_id_and_split_columns())


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and include a digest of the matching item IDs."""
    report = measure_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(near_item_ids)) AS n_near_items",
    )


def license_families(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's license family, with the matching paragraph and notice as evidence."""
    scanned = scan_licenses(read_table(spark, folder, "documents"), fit_licenses(spark))
    return scanned.withColumn("families", F.array_join("families", ","))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    docs = read_table(spark, folder, "documents")
    return identify_language(
        docs, fit_language_model(docs.filter(~held_out())), keep=_id_and_split_columns()
    )


def raked_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampling rate and whether it is sampled, for a smoothed mixture of half the tokens."""
    return mix_documents(read_table(spark, folder, "documents"))


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using a 90% Jaccard threshold on three-word shingles."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=3, percent=90
    ).drop("is_first")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents. Returns removed word counts and digests of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents"), window=50
    )
    normalized_text = F.trim(
        F.regexp_replace(null_to_empty("text"), r"[\t-\r ]{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _id_and_split_columns() -> KeepColumns:
    return ["doc_id", held_out().alias("held_out")]
