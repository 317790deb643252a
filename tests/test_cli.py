"""End-to-end tests for the command-line interface."""

import re

import pytest

from swarmlens.cli import main
from swarmlens.sources.tables import SIGHTINGS
from tests import brute_force
from tests.made_up import make_small_tables, write_tables
from tests.support import executed_plans, read_sorted_lines, rows


@pytest.fixture
def run(spark, tmp_path):
    tables_folder = write_tables(tmp_path / "tables", make_small_tables())
    paths = {
        "tables": tables_folder,
        "sightings": SIGHTINGS.path_in(tables_folder),
        "out": tmp_path,
    }
    return lambda command: main([arg.format(**paths) for arg in command.split()])


def test_networks_can_be_written_merged_and_loaded_as_a_graph(spark, run, tmp_path):
    run("network as_network 2016 5 5 --tables {tables} --cap 2 --out {out}/links")
    run("traffic 2016-05-01 2016-05-02 --tables {tables} --cap 2 --out {out}/traffic")
    run("merge {out}/links {out}/traffic --out {out}/merged")
    assert read_sorted_lines(tmp_path / "merged") == [
        "10\t11\t1.5",
        "9\t10\t4.25",
        "9\t11\t1.5",
    ]
    run("load-graph {out}/merged --out {out}/graph")
    assert rows(spark.read.parquet(f"{tmp_path}/graph/vertices")) == [
        (9, 1),
        (10, 1),
        (11, 1),
    ]


def test_existing_output_prints_one_line_error_and_exits_nonzero(run, tmp_path, capsys):
    command = (
        "leecher-traffic 2016-05-01 --mode 0 --tables {tables} --cap 2 --out {out}/hour"
    )
    run(command)
    assert read_sorted_lines(tmp_path / "hour") == ["9\t10\t1.0"]
    with pytest.raises(SystemExit, match="1"):
        run(command)
    assert capsys.readouterr().err.endswith(
        "hour=0 exists already; ask to replace it\n"
    )


def test_stream_merges_incoming_edge_files(run, tmp_path, capsys):
    (tmp_path / "arrivals/maxtorrents10/5/1").mkdir(parents=True)
    (tmp_path / "arrivals/maxtorrents10/5/1/part-0").write_text(
        "2\t1\t0.5\n1\t2\t0.125\n"
    )
    run("stream edge-merge {out}/arrivals --out {out}/store")
    assert "0.625" in capsys.readouterr().out


def test_computes_pagerank_from_traffic_output_path(spark, run, tmp_path):
    run("traffic 2016-05-01 --tables {tables} --cap 2 --out {out}/traffic")
    run("rank {out}/traffic --out {out}/daily")
    run("query graph_pagerank --edges {out}/traffic --out {out}/merged")
    edges = [
        (int(src), int(dst), float(weight))
        for src, dst, weight in map(str.split, read_sorted_lines(tmp_path / "traffic"))
    ]
    for name in ("daily", "merged"):
        scores = dict(
            rows(spark.read.parquet(f"{tmp_path}/{name}").select("id", "score"))
        )
        assert scores == pytest.approx(
            brute_force.pagerank(brute_force.adjacency(edges))
        )


def test_query_accepts_database_cap_and_date_and_prunes_partitions(
    spark, small_crawl, run, tmp_path
):
    spark.sql(f"CREATE DATABASE by_date LOCATION '{tmp_path}/database'")
    for name, df in (
        ("torrentsperip", small_crawl.sightings),
        ("dailysharedtorrents", small_crawl.activity),
    ):
        df.write.partitionBy("year", "month", "day").saveAsTable(f"by_date.{name}")
    with executed_plans(spark) as plans:
        run(
            "query swarm_sessions --database by_date --cap 1 --dates 2016-05-02 --out {out}/sessions"
        )
    assert rows(
        spark.read.parquet(f"{tmp_path}/sessions").select("peeruid", "infohash")
    ) == [("p1", "h1")]
    assert (
        len(re.findall(r"PartitionFilters: .*\(day#\d+ = 2\)", plans[-1]))
        == plans[-1].count("ReadSchema")
        >= 2
    )
    with pytest.raises(SystemExit, match="1"):
        run("query peer_retention --database by_date --cap 1")


def test_lenient_merge_quarantines_and_counts_invalid_lines(
    spark, run, tmp_path, capsys
):
    # The last two lines are intentionally malformed.
    (tmp_path / "edges").write_text("2\t1\t0.5\n1,2,3\n1,2,3\n")
    run("merge {out}/edges --lenient --out {out}/merged")
    assert capsys.readouterr().out.startswith("2 invalid lines")
    assert rows(
        spark.read.parquet(f"{tmp_path}/merged/_quarantine/lines").select(
            "line", "copies"
        )
    ) == [("1,2,3", 2)]
    run("merge {out}/merged --out {out}/again")
    assert read_sorted_lines(tmp_path / "again") == ["1\t2\t0.5"]
