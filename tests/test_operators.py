"""Test the generic operators against plain Python reference results and on skewed keys."""

import random
import re
import statistics
from collections import defaultdict
from itertools import combinations, combinations_with_replacement

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from swarmlens.operators import similarity
from swarmlens.operators.joins import attach
from swarmlens.operators.pairs import (
    _replicate_to_tiles,
    _repartition_large_groups,
    _with_node_count,
    generate_pairs,
)
from swarmlens.operators.projection import project_weighted
from swarmlens.operators.ranking import exact_median, with_row_number, top_k
from swarmlens.operators.similarity import probably_similar_sets, similar_sets
from tests.made_up import make_dataframe
from tests.support import (
    AGGRESSIVE_SKEW_JOIN_CONF,
    get_final_plan,
    rows,
    count_rows_per_task,
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.sets(st.tuples(st.integers(0, 2), st.integers(-5, 12)), min_size=8),
    st.integers(1, 5),
    st.booleans(),
)
def test_generate_pairs_emits_each_pair_exactly_once(
    spark, members, block_size, self_pairs
):
    df = make_dataframe(
        spark,
        "team int, node int, size int",
        [(team, node, node * node) for team, node in members],
    )
    pairs = generate_pairs(
        df,
        ["team"],
        "node",
        carry=["size"],
        self_pairs=self_pairs,
        block_size=block_size,
    )
    combinations_fn = combinations_with_replacement if self_pairs else combinations
    expected = [
        (g, a, b, a * a, b * b)
        for (g, a), (h, b) in combinations_fn(sorted(members), 2)
        if g == h
    ]
    assert rows(pairs.select("team", "src", "dst", "src_size", "dst_size")) == sorted(
        expected
    )


def test_large_group_pairs_are_balanced_across_tasks(spark):
    group_size = 3000
    pairs = generate_pairs(
        spark.range(group_size).withColumn("team", F.col("id") < 0), ["team"], "id"
    )
    rows_per_task = count_rows_per_task(pairs)
    assert sum(rows_per_task) == group_size * (group_size - 1) // 2
    assert max(rows_per_task) < sum(rows_per_task) / 7


def test_large_group_is_repartitioned_before_tile_replication(spark):
    members = _with_node_count(
        spark.range(2048).withColumn("team", F.col("id") < 0), ["team"], ()
    )
    rows_per_task = count_rows_per_task(
        _replicate_to_tiles(
            _repartition_large_groups(members, ["team"], "id", 128), "id", 128
        )
    )
    assert (
        sum(rows_per_task) == 2048 * 16 and max(rows_per_task) < sum(rows_per_task) / 6
    )


def test_identical_pairs_from_large_groups_are_mostly_colocated(spark):
    members = spark.range(40 * 64).selectExpr("id DIV 64 AS team", "id % 64 AS node")
    pairs = generate_pairs(members, ["team"], "node", block_size=8).withColumn(
        "task", F.spark_partition_id()
    )
    assert pairs.select("src", "dst", "task").distinct().count() < 1.5 * (64 * 63 // 2)


def test_colocated_groups_aggregate_without_shuffling_pairs(spark):
    members = spark.range(1, 40, 6).selectExpr(
        "id % 4 AS club", "id AS team", "explode(sequence(0L, id)) AS node"
    )
    pairs = generate_pairs(
        members, ["club", "team"], "node", together=["club"], block_size=4
    )
    local_counts = pairs.groupBy("_task", "club", "src", "dst").count().drop("_task")
    assert rows(local_counts) == rows(
        generate_pairs(members, ["club", "team"], "node")
        .groupBy("club", "src", "dst")
        .count()
    )
    assert not re.search("Exchange .*src", get_final_plan(local_counts))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_attach_uses_skew_join_between_aggregations_on_join_key(spark, configure, how):
    configure(AGGRESSIVE_SKEW_JOIN_CONF)
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 997) AS key", "xxhash64(id) AS x"
    )
    joined = attach(df, df.groupBy("key").count(), ["key"], how)
    result = joined.groupBy("key").agg(
        F.count("*").alias("rows"), *map(F.max, joined.columns)
    )
    assert "skew=true" in get_final_plan(result)
    assert sum(row.rows for row in result.collect()) == 90_000


def test_top_k_limits_groups_before_shuffle_and_aggregates_all_rows(spark):
    df = spark.range(0, 1000, numPartitions=4).selectExpr("id % 2 AS key", "id")
    top_rows = top_k(df, ["key"], [F.desc("id")], 2, rows=F.count("*"))
    assert rows(top_rows) == [
        (0, 996, 2, 500),
        (0, 998, 1, 500),
        (1, 997, 2, 500),
        (1, 999, 1, 500),
    ]
    assert "row_number(), 2, Partial" in get_final_plan(top_rows)


@pytest.fixture
def hot_groups(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    groups = {
        "hot": rng.choices(range(-200, 200), k=900),
        "odd": [5, 1, 1],
        "even": [4, 1],
        "one": [2**40],
    }
    return groups, make_dataframe(
        spark, "key string, x bigint", [(key, x) for key in groups for x in groups[key]]
    )


def test_row_numbers_are_contiguous_across_range_partitions(hot_groups):
    groups, df = hot_groups
    expected = [
        (key, i + 1, x, len(xs))
        for key, xs in groups.items()
        for i, x in enumerate(sorted(xs, reverse=True))
    ]
    ranked = with_row_number(df, ["key"], [F.desc("x")])
    assert rows(ranked.select("key", "position", "x", "group_size")) == sorted(expected)


def test_medians_are_exact(hot_groups):
    groups, df = hot_groups
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert rows(exact_median(df, ["key"], "x")) == sorted(expected)


def test_projection_accepts_arbitrary_column_names(spark):
    sales = [
        ("mon", "a", 1),
        ("mon", "a", 2),
        ("mon", "a", 2),
        ("mon", "b", 1),
        ("tue", "a", 1),
        (None, "b", 1),
    ]
    projected = project_weighted(
        make_dataframe(spark, "src string, shop string, item int", sales),
        "src",
        "shop",
        "item",
    )
    assert rows(projected) == [("a", "b", 1, 1, 2 / 3)]


@pytest.mark.parametrize(
    "join, popular, own", [(similar_sets, 5, 3), (probably_similar_sets, 1, 2)]
)
def test_elements_common_to_all_sets_do_not_cause_candidate_explosion(
    spark, join, popular, own
):
    """An all-pairs comparison would take many minutes. Only the last two sets are similar."""
    num_sets = 100_000
    first_element = f"least(id, {num_sets - 2}) * {own}"
    elements = f"concat(sequence({-popular}L, -1), sequence({first_element}, {first_element} + {own - 1}))"
    members = spark.range(num_sets).selectExpr("id", f"explode({elements}) AS element")
    assert rows(join(members, "id", "element", 2, 0.5)) == [
        (num_sets - 2, num_sets - 1, popular + own, 1.0)
    ]


@pytest.mark.parametrize("min_common, min_jaccard", [(1, 0.1), (3, 0.6), (2, 1.0)])
def test_similarity_joins_against_brute_force(
    spark, monkeypatch, min_common, min_jaccard
):
    rng = random.Random(min_common)
    sets = defaultdict(set)
    for set_id in range(90):
        sets[set_id].update(
            int(rng.paretovariate(0.8)) for _ in range(rng.randint(1, 30))
        )
    expected = set()
    for a, b in combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if (
            common >= min_common
            and (jaccard := common / len(sets[a] | sets[b])) >= min_jaccard
        ):
            expected.add((a, b, common, jaccard))
    members = make_dataframe(
        spark,
        "who int, what bigint",
        [(set_id, x) for set_id in sets for x in sets[set_id]],
    )

    assert (
        rows(similar_sets(members, "who", "what", min_common, min_jaccard))
        == sorted(expected)
        != []
    )
    approx_pairs = set(
        rows(probably_similar_sets(members, "who", "what", min_common, min_jaccard))
    )
    assert approx_pairs <= expected and len(approx_pairs) >= 0.95 * len(expected)
    monkeypatch.setattr(similarity, "_SMALL_BAND", 0)
    assert (
        set(
            rows(probably_similar_sets(members, "who", "what", min_common, min_jaccard))
        )
        == approx_pairs
    )
