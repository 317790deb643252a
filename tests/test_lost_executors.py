"""Test that query results are recoverable after executor loss."""

import pytest

from swarmlens.cli import get_standard_queries
from tests.support import assert_same_table


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks to simulate losing every executor."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnHost(
        spark_env.blockManager().blockManagerId().host()
    )
    for rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "name",
    ["tracker_coverage", "torrent_triangles", "graph_core_numbers", "graph_sparsify"],
)
def test_result_is_unchanged_after_executor_loss(spark, odd_folder, name):
    result_df = get_standard_queries()[name](spark, odd_folder)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_table(result_df.toArrow(), expected)
