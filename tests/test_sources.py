"""Test input table readers, edge files, versioned tables and scratch storage."""

import datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from swarmlens import Crawl, Dates, Months
from swarmlens.functions.dates import with_date_column
from swarmlens.functions.text import escape, unescape
from swarmlens.sources.edge_files import read_edge_list, write_edge_list
from swarmlens.sources.files import Location
from swarmlens.sources.tables import ACTIVITY, SchemaError
from swarmlens.sources.versioned import VersionedTable
from swarmlens.workspace import materialize, release_scratch, get_shared_folder
from tests.made_up import make_dataframe
from tests.support import Stop, rows, stop_at_call


def test_with_date_column_drops_invalid_dates(spark):
    fields = [
        (y, m, d)
        for y in (0, 1, 1900, 2000, 2015, 2016, 9999, 10000)
        for m in range(14)
        for d in range(33)
    ]
    years = [Months(year) for year in (1, 1900, 2000, 2015, 2016, 9999)]
    valid_dates = with_date_column(
        make_dataframe(
            spark,
            "year int, month int, day int",
            [*fields, (None, 1, 1), (2**31 - 1, 1, -1)],
        )
    )
    assert rows(valid_dates) == [(day,) for year in years for day in year.days()]


def test_period_filter_matches_date_membership(spark):
    days = Months(2015).days() + Months(2016).days()
    df = make_dataframe(
        spark, "year int, month int, day int", [day.timetuple()[:3] for day in days]
    )
    sparse_dates = Dates(
        datetime.date(year, year % 12 + 1, year % 28 + 1) for year in range(1, 3000)
    )
    for period in (
        Months(2016, 2, 3),
        Months(None, 12),
        Dates([]),
        Dates(["2015-03-01", "2016-02-29"]),
        sparse_dates,
    ):
        assert rows(with_date_column(df.filter(period.condition()))) == [
            (day,) for day in days if day in period
        ]


def test_schema_error_lists_all_invalid_columns(spark, tmp_path):
    df = make_dataframe(
        spark,
        "peeruid string, shared string, year int, month int",
        [("p", "1", 2016, 5)],
    )
    df.write.parquet(f"{tmp_path}/t")
    with pytest.raises(
        SchemaError, match="shared is string, not bigint; day is missing"
    ):
        ACTIVITY.read(spark, tmp_path / "t")


def test_accepts_partitioned_tables_narrower_types_and_extra_columns(spark, tmp_path):
    schema = "note string, shared int, PeerUid string, year int, month int, day int"
    df = make_dataframe(spark, schema, [("", 3, "p", 2016, 5, 1)])
    df.write.partitionBy("year", "month", "day").saveAsTable(
        ACTIVITY.name, path=f"{tmp_path}/t"
    )
    for crawl in (
        Crawl.from_folder(spark, tmp_path, activity=tmp_path / "t"),
        Crawl.from_catalog(spark, "default"),
    ):
        assert dict(crawl.activity.dtypes) == ACTIVITY.types
        assert rows(crawl.activity) == [("p", 3, 2016, 5, 1)]


def test_string_date_fields_are_cast_without_losing_partition_pruning(spark, tmp_path):
    days = [
        ("2016", "05", "1"),
        ("2016", "5", "01"),
        ("2016", "05", "10"),
        ("2016", "May", "1"),
        (None, "05", "1"),
    ]
    df = make_dataframe(
        spark,
        "peeruid string, shared int, year string, month string, day string",
        [("p", 3, *d) for d in days],
    )
    df.write.partitionBy("year", "month", "day").saveAsTable(
        "feed_by_text", path=f"{tmp_path}/partitioned"
    )
    df.write.parquet(f"{tmp_path}/flat")
    # Corrupt another day's partition so the read fails unless it is pruned.
    for path in tmp_path.glob("partitioned/*/*/day=10/part-*"):
        path.write_bytes(b"corrupt")
    unpartitioned_crawl = Crawl.from_folder(spark, tmp_path, activity=tmp_path / "flat")
    for crawl in (
        Crawl.from_catalog(spark, activity="feed_by_text"),
        unpartitioned_crawl,
    ):
        assert (
            rows(crawl.during(Dates("2016-05-01")).activity)
            == [("p", 3, 2016, 5, 1)] * 2
        )


def test_crawl_reports_missing_and_unknown_tables():
    with pytest.raises(ValueError, match="torrentsperip"):
        Crawl.from_frames().check()
    with pytest.raises(ValueError, match="unknown tables"):
        Crawl.from_frames(peers=None)


def test_edge_list_round_trips_special_ids_and_weights(spark, tmp_path):
    ids = ["\ufefffirst", "", " ", "tab\t", "\n\r", "%09", "%2509", "\U0001f30d"]
    weights = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        1e-5,
        -0.0,
        2e23,
        1 / 3,
        float("inf"),
    ]
    edges = list(zip(ids, reversed(ids), weights))
    write_edge_list(
        make_dataframe(spark, "src string, dst string, weight double", edges),
        tmp_path / "edges",
    )
    assert rows(read_edge_list(spark, tmp_path / "edges", "string")) == sorted(edges)


def test_escaping_is_reversible_and_preserves_unambiguous_percent_signs(spark):
    fragments = ["", "%", "25", "09", "0", "EF%BB%BF", "\t", "\ufeff"]
    ids = make_dataframe(
        spark,
        "id string",
        [("".join(parts),) for parts in product(fragments, repeat=4)] + [("ab%20",)],
    )
    escaped = ids.withColumn("field", escape(ids.id))
    assert rows(escaped.filter(unescape(escaped.field) != escaped.id)) == []
    assert dict(rows(escaped))["ab%20"] == "ab%20"


@pytest.mark.parametrize("fan_in", [2, 3, 16])
def test_versioned_table_applies_upserts_and_deletes(spark, tmp_path, fan_in):
    table = VersionedTable(spark, tmp_path, "name string, count int", ["name"], fan_in)
    assert rows(table.read()) == []
    history = [
        [("a", 1, False), ("b", 1, False)],
        [("a", None, False)],
        [("b", 1, True)],
        [("c", 4, False)],
    ]
    for version, changes in enumerate(history):
        table.commit(
            version,
            make_dataframe(spark, "name string, count int, _deleted boolean", changes),
            {"at": version},
        )
    assert rows(table.read()) == [("a", None), ("c", 4)]
    assert rows(table.read(before=2)) == [("a", None), ("b", 1)]
    assert (table.note(), table.note(before=2)) == ({"at": 3}, {"at": 1})

    active_files = table.read().inputFiles() + table.read(before=3).inputFiles()
    assert len(table.superseded()) == {2: 4, 3: 3, 16: 0}[fan_in]
    assert not any(
        folder in file for folder in table.superseded() for file in active_files
    )


def test_version_commit_is_atomic_and_idempotent(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, "id bigint")
    table.commit(0, spark.range(1))
    with stop_at_call(Location, "rename", 1), pytest.raises(Stop):
        table.commit(1, spark.range(1, 2))
    assert rows(table.read()) == [(0,)]
    for _ in range(2):
        table.commit(1, spark.range(1, 2))
    assert rows(table.read()) == [(0,), (1,)]
    with pytest.raises(ValueError, match="at version 1 already"):
        table.commit(0, spark.range(1))


def test_release_scratch_deletes_only_scratch_tables_from_shared_folder(spark):
    shared_folder = Path(spark.conf.get("spark.checkpoint.dir"))
    (shared_folder / "not_ours").touch()
    scratch_file = Path(
        materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
    )
    assert scratch_file.exists() and scratch_file.is_relative_to(shared_folder)
    release_scratch(spark)
    assert not scratch_file.exists() and (shared_folder / "not_ours").exists()


def test_cluster_requires_configured_shared_folder():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


@pytest.mark.parametrize(
    "master, warehouse",
    [("local[2]", "file:/data/warehouse"), ("yarn", "hdfs:///warehouse")],
)
def test_shared_folder_falls_back_to_warehouse_accessible_to_all_executors(
    master, warehouse
):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": warehouse}, sparkContext=context
    )
    assert get_shared_folder(session) == warehouse
