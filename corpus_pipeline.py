"""Build a training mixture from raw documents: quality and toxicity filtering, deduplication, decontamination, mixing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and returns a subset of the
rows of ``docs`` with all columns unchanged, regardless of their names. Empty input produces empty output. Rows are
identified by the composite key of id and text, so ids may be null or duplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swarmlens.llm.corpus import (
    among,
    document_key,
    held_out,
    read_table,
    exclude_documents,
)
from swarmlens.llm.decontamination import measure_contamination
from swarmlens.llm.fertility import evaluate_quality
from swarmlens.llm.jaccard_join import drop_near_duplicates
from swarmlens.llm.mixing import mix_documents
from swarmlens.llm.toxicity import fit_toxicity, score_toxicity
from swarmlens.workspace import write_scratch_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers in their group's token statistics.

    Null and empty texts are dropped, long texts are evaluated without truncation, and range bounds are inclusive.
    """
    return exclude_documents(
        docs, evaluate_quality(docs, keep=[document_key()]).filter("NOT kept")
    )


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept, long texts are scanned in full, and a score equal to the threshold counts as toxic.
    """
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"),
        read_table(spark, sf_dir, "labels").filter(~held_out()),
    )
    return (
        score_toxicity(docs, model, keep=[F.struct("*").alias("row")])
        .filter("predicted = 0")
        .select("row.*")
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster linked by at least 80% Jaccard similarity of five-word shingles.

    Texts without words are kept, and long texts are compared without truncation. If ids tie, one row is kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item.

    Null and empty texts are kept, and long texts are scanned in full. Rows are checked independently, so no ties arise.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    report = measure_contamination(
        docs, benchmark, slop=0, full_index=False, keep=[document_key()]
    )
    return exclude_documents(docs, report.filter("contaminated"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, using smoothed source, language and topic proportions.

    Null and empty texts are sampled like any other, and long texts count in full. Ties between topics resolve to
    the larger topic, and duplicate rows are sampled together.
    """
    return among(docs, mix_documents(docs, keep=[document_key()]).filter("copies > 0"))


STAGES = [
    ("quality_rules", quality_rules),
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet to shared storage and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    stage_output = None
    for _, stage in STAGES:
        stage_output = write_scratch_table(
            stage(spark, docs, sf_dir), replaces=stage_output
        )
        docs = stage_output.rows
    return docs
