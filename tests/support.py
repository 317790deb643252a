"""Shared test helpers for locating sample tables and comparing Spark results with reference SQL."""

import os
import re
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.sql_definitions import get_sql_definition, with_shared_views

# Make Spark plan small test tables like large ones: disable automatic broadcast joins and split skewed partitions.
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def require_sample_folder(scale_factor: str) -> str:
    """Return the sample folder for a scale factor such as ``sf0.01``. Skip the test if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB, with a view for each table in ``folder``."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return conn.sql(statement).to_arrow_table()


def select(folder: str, statement: str) -> list[tuple]:
    """Run a statement with the shared views available and return its rows as tuples."""
    table = run_sql(folder, with_shared_views(statement))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def list_data_files(folder: Path) -> dict[str, int]:
    """Map the relative path of each data file under ``folder`` to its modification time."""
    files = (path for path in folder.rglob("part-*") if path.is_file())
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}


def read_sorted_lines(folder: Path) -> list[str]:
    """Return the sorted lines of all data files under ``folder``."""
    return sorted(
        line
        for name in list_data_files(folder)
        for line in (folder / name).read_text().split("\n")[:-1]
    )


class Stop(Exception):
    """Raised to simulate a process crash in the middle of an operation."""


def stop_at_call(target, attribute: str, call_number: int):
    """Return a patch that makes the given call (1-based) of a function raise :class:`Stop` instead of running."""
    original = getattr(target, attribute)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call_number:
            raise Stop
        return original(*args, **kwargs)

    return mock.patch.object(target, attribute, fail_on_nth_call)


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def executed_plans(spark) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the final plans of all queries executed in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []
    start_time = time.time()
    yield plans
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = status_store.executionsList().reverseIterator()
    while executions.hasNext() and (
        execution := executions.next()
    ).submissionTime() >= int(1000 * start_time):
        plans.insert(0, execution.physicalPlanDescription())


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a tolerance to allow for summation order."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].equals(expected[name]), f"column {name} differs"
    for name in float_columns:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls of {name} differ"
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            rtol=1e-9,
            atol=1e-13,
            err_msg=name,
        )


def assert_matches_sql(spark, query: Callable, folder: str) -> None:
    """Assert that the Spark query returns the same result as its SQL definition in DuckDB."""
    assert_same_table(
        query(spark, folder).toArrow(), run_sql(folder, get_sql_definition(query))
    )


def get_shuffle_columns(plans: list[str]) -> list[set[str]]:
    """Return the input column names of each shuffle in plans captured by :func:`executed_plans`."""
    shuffles = []
    for plan in plans:
        tree = plan.split("\n\n")[0].split("== Initial Plan ==")[0]
        for node_id in re.findall(r"- Exchange \((\d+)\)", tree):
            columns = re.search(rf"\n\({node_id}\) Exchange\s*\nInput(.*)", plan)[1]
            shuffles.append(set(re.findall(r"(\w+)#\d+", columns)))
    return shuffles
