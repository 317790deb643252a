"""Test the holdout split, sample size limits and the broadcast join threshold."""

import zlib

import pytest
from pyspark.sql import functions as F

from swarmlens.llm.corpus import (
    BROADCAST_BYTES,
    collect_examples,
    held_out,
    join_lookup,
    sample_per_label,
)
from tests.made_up import make_dataframe
from tests.support import AGGRESSIVE_SKEW_JOIN_CONF, get_final_plan, rows


def test_holds_out_quarter_of_ids_by_checksum(spark):
    ids = spark.range(-20, 200).toDF("doc_id")
    assert rows(ids.filter(held_out())) == [
        (n,) for n in range(-20, 200) if zlib.crc32(str(n).encode()) % 4 == 2
    ]


def test_sample_is_bounded_per_label_and_independent_of_partitioning(spark):
    df = spark.range(50_000).selectExpr(
        "id", "if(id < 3, 'rare', 'hot') AS label", "lpad(id, 10, '0') AS text"
    )
    sample, repartitioned_sample = (
        sample_per_label(input_df, 100, F.col("id"), 2)
        for input_df in (df, df.repartition(5))
    )
    assert rows(sample.groupBy("label").count()) == [
        ("hot", 100),
        ("rare", 3),
    ] and rows(sample) == rows(repartitioned_sample)
    assert sorted(collect_examples(sample, 55)[1]) == ["hot"] * 5 + ["rare"] * 3


def test_truncates_oversized_text_to_remaining_budget(spark):
    records = [
        ("a", "x" * 50, 0.1),
        ("a", "short", 0.2),
        ("b", "y" * 50, 0.3),
        ("b", "z" * 50, 0.4),
    ]
    sample = make_dataframe(spark, "label string, text string, draw double", records)
    assert collect_examples(sample, 8) == (["xxx", "short", "y" * 8], ["a", "a", "b"])


@pytest.mark.parametrize(
    "side_bytes, sign",
    [(BROADCAST_BYTES, "BroadcastHashJoin"), (BROADCAST_BYTES + 1, "skew=true")],
)
def test_lookup_falls_back_to_skew_join_above_broadcast_threshold(
    spark, configure, side_bytes, sign
):
    configure(AGGRESSIVE_SKEW_JOIN_CONF)
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 997) AS key", "xxhash64(id) AS x"
    )
    joined_df = join_lookup(
        skewed_df, spark.range(997).toDF("key"), side_bytes, ["key"]
    )
    assert sign in get_final_plan(joined_df.groupBy("key").agg(F.max("x")))
