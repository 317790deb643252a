"""Check physical plans for pruned scans and the absence of redundant work, Python UDFs and Cartesian products."""

import re

import pytest

from swarmlens import Crawl, Dates
from swarmlens.functions.dates import DAY_FIELDS
from swarmlens.ingest.collectors import write_merged_sightings
from swarmlens.networks import cooccurrence
from swarmlens.plans.swarms import join_torrent_sizes
from swarmlens.reports import traffic as traffic_reports
from swarmlens.sources.crawl import ROLES
from swarmlens.sources.edge_files import EdgeTree
from tests.support import (
    AGGRESSIVE_SKEW_JOIN_CONF,
    executed_plans,
    get_final_plan,
    count_rows_per_task,
    get_shuffle_columns,
)


@pytest.fixture(scope="module")
def partitioned(spark, small_crawl, tmp_path_factory):
    folder = tmp_path_factory.mktemp("partitioned")
    for role, table in ROLES.items():
        partition_cols = DAY_FIELDS if table.is_dated else None
        getattr(small_crawl, role).write.parquet(
            table.path_in(folder), partitionBy=partition_cols
        )
    return Crawl.from_folder(spark, folder)


@pytest.fixture(autouse=True)
def as_on_a_cluster(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "5000",
        }
    )


def find_file_scans(plan):
    return [line for line in plan.splitlines() if "FileScan" in line]


def test_scans_use_predicate_pushdown_and_column_pruning(partitioned):
    scans = "\n".join(
        find_file_scans(get_final_plan(cooccurrence.country_network(partitioned, 2)))
    )
    assert (
        "Not(EqualTo(country,null))" in scans and "LessThanOrEqual(shared,2)" in scans
    )
    assert "ReadSchema: struct<infohash:string,peeruid:string,country:string>" in scans


@pytest.mark.parametrize(
    "job, tables",
    [
        (cooccurrence.torrent_network, 2),
        (cooccurrence.as_network, 2),
        (cooccurrence.country_overlap_histogram, 2),
        (cooccurrence.monthly_torrent_network, 2),
        (traffic_reports.top_partners, 3),
        (traffic_reports.cache_savings, 3),
    ],
)
def test_plan_scans_each_table_once_and_avoids_unscalable_operators(
    partitioned, job, tables
):
    plan = get_final_plan(job(partitioned, 2))
    assert len(find_file_scans(plan)) == tables
    assert not re.search("Cartesian|NestedLoop|Broadcast|SinglePartition|Python", plan)


@pytest.mark.parametrize(
    "job, shuffles", [(cooccurrence.torrent_network, 6), (cooccurrence.as_network, 7)]
)
def test_shuffle_count_includes_only_one_activity_feed_shuffle(
    partitioned, job, shuffles
):
    plan = get_final_plan(job(partitioned, 2))
    assert len(re.findall("- Exchange ", plan)) == shuffles
    assert not re.search(r"Aggregate\(keys=\[peeruid#\d+, date#\d+\]", plan)


@pytest.mark.parametrize(
    "dates, rebalances", [(["2016-05-01"], False), (["2016-05-01", "2016-05-02"], True)]
)
def test_edge_write_avoids_range_partitioning_and_rebalances_only_for_multiple_dates(
    spark, partitioned, tmp_path, dates, rebalances
):
    with executed_plans(spark) as plans:
        EdgeTree(spark, tmp_path, 2, Dates(dates)).write(
            cooccurrence.as_network(partitioned.during(Dates(dates)), 2)
        )
    assert (
        "rangepartitioning" not in plans[-1]
        and ("REBALANCE" in plans[-1]) == rebalances
    )


def test_top_torrents_by_link_scans_tables_once_and_limits_before_shuffling_pairs(
    spark, partitioned
):
    with executed_plans(spark) as plans:
        top_torrents = traffic_reports.rank_torrents_by_link(partitioned, 2)
    (swarms_plan,), plan = plans, get_final_plan(top_torrents)
    assert swarms_plan.split("== Initial Plan ==")[0].count("Scan parquet") == 3
    assert not any(table.name + ".parquet" in plan for table in ROLES.values())
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|SinglePartition|Python", swarms_plan + plan
    )
    assert "row_number(), 3, Partial" in plan and not re.search(
        r"hashpartitioning\(src.*infohash", plan
    )


def test_join_torrent_sizes_distributes_skewed_torrent_across_tasks(
    spark, small_crawl, configure
):
    configure(
        {
            **AGGRESSIVE_SKEW_JOIN_CONF,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    peer_counts = spark.range(0, 60_060, 1, 8).selectExpr(
        "if(id < 60000, 'h1', 'h2') AS infohash",
        "date_from_unix_date(int(id % 60)) AS date",
        "int(id DIV 60) AS asnumber",
        "2L AS peers",
    )
    swarms = join_torrent_sizes(peer_counts, small_crawl).filter(
        "swarm_peers = 2000 AND size_gib = 2"
    )
    rows_per_task = count_rows_per_task(swarms)
    assert sum(rows_per_task) == 60_000 and max(rows_per_task) <= 15_000
    assert "skew=true" in get_final_plan(swarms.selectExpr("max(asnumber)"))


def test_collector_merge_shuffles_and_writes_new_dates_once(
    spark, partitioned, tmp_path
):
    with executed_plans(spark) as plans:
        write_merged_sightings(
            partitioned.sightings, partitioned.sightings, tmp_path / "merged"
        )
    assert sum("peeruid" in columns for columns in get_shuffle_columns(plans)) == 1
    assert sum("WriteFiles" in plan for plan in plans) == 1
