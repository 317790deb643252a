"""Test failure recovery, idempotency and late-arriving data in the incremental jobs."""

import datetime

import pytest

from swarmlens.functions.dates import split_date
from swarmlens.incremental import refresh
from swarmlens.incremental.backfill import backfill, get_completed_days
from swarmlens.incremental.export import TorrentGraphExport
from swarmlens.incremental.history import LinkHistory
from swarmlens.networks.cooccurrence import torrent_network
from swarmlens.sources.edge_files import EdgeTree
from swarmlens.sources.files import Location
from swarmlens.sources.periods import Dates
from swarmlens.sources.tables import ACTIVITY, SIGHTINGS
from tests.made_up import MAY_1, make_crawl, make_dataframe, make_sighting
from tests.support import Stop, list_data_files, read_sorted_lines, rows, stop_at_call


def make_crawl_from_sightings(spark, sightings):
    return make_crawl(
        spark,
        {SIGHTINGS: sightings, ACTIVITY: [(row[1], 1, *row[4:7]) for row in sightings]},
    )


def may_date(day):
    return datetime.date(2016, 5, day)


def test_interrupted_backfill_resumes_without_rewriting_completed_days(spark, tmp_path):
    crawl = make_crawl_from_sightings(
        spark,
        [
            make_sighting("h", c, country=c, day=day)
            for day in (1, 15, 31)
            for c in ("CH", "DE", "US")
        ],
    )
    month_path = tmp_path / "max_torrents=10/year=2016/month=5"
    with stop_at_call(Location, "publish_text", 2), pytest.raises(Stop):
        backfill(crawl, tmp_path, 2016, 5, 5, days_per_step=10)
    assert get_completed_days(spark, tmp_path) == {
        may_date(day) for day in range(1, 11)
    }
    committed_files = list_data_files(month_path / "day=1")
    uncommitted_files = list_data_files(month_path / "day=15")
    # Simulate a partial file left by an interrupted write, in a partition that has no edges.
    (month_path / "day=16").mkdir()
    (month_path / "day=16/part-00000.txt").write_text("CH\tD")

    summary = rows(backfill(crawl, tmp_path, 2016, 5, 5))
    assert summary == [
        (2016, 5, day, *((3, 3) if day in (1, 15, 31) else (0, 0)))
        for day in range(1, 32)
    ]
    assert list_data_files(month_path / "day=1") == committed_files
    assert (
        uncommitted_files
        and not uncommitted_files.keys() & list_data_files(month_path / "day=15").keys()
    )

    files_before_rerun = list_data_files(tmp_path)
    assert rows(backfill(crawl, tmp_path, 2016, 5, 5)) == summary
    assert list_data_files(tmp_path) == files_before_rerun


EARLY_SIGHTINGS = [
    make_sighting(torrent, "p", day=day) for torrent in "ab" for day in (1, 2)
] + [make_sighting("a", "q", day=2)]
LATE_SIGHTINGS = [
    make_sighting("b", "q", day=2),
    make_sighting("c", "p", day=2),
    make_sighting("a", "p", day=2, hour=9),
]


def test_late_sightings_join_existing_data_and_rewrite_only_affected_partitions(
    spark, tmp_path
):
    store = refresh.TorrentNetworkStore(spark, tmp_path)
    store.take_in(make_crawl_from_sightings(spark, EARLY_SIGHTINGS))
    unaffected_files = list_data_files(tmp_path / "networks/year=2016/month=5/day=1")

    changes_df = store.take_in(make_crawl_from_sightings(spark, LATE_SIGHTINGS))
    assert [row[2:] for row in rows(changes_df)] == [
        (2, "a", "b", 1, 2),
        (2, "a", "c", None, 1),
        (2, "b", "c", None, 1),
    ]
    assert rows(store.networks()) == rows(
        split_date(
            torrent_network(
                make_crawl_from_sightings(spark, EARLY_SIGHTINGS + LATE_SIGHTINGS)
            )
        )
    )
    assert (
        list_data_files(tmp_path / "networks/year=2016/month=5/day=1")
        == unaffected_files
        != {}
    )

    files_before_rerun = list_data_files(tmp_path)
    assert rows(store.take_in(make_crawl_from_sightings(spark, LATE_SIGHTINGS))) == []
    assert list_data_files(tmp_path) == files_before_rerun


def test_replaying_batch_completes_interrupted_refresh(spark, tmp_path):
    store = refresh.TorrentNetworkStore(spark, tmp_path)
    with stop_at_call(refresh, "write_by_date", 2), pytest.raises(Stop):
        store.take_in(make_crawl_from_sightings(spark, EARLY_SIGHTINGS))
    store.take_in(make_crawl_from_sightings(spark, EARLY_SIGHTINGS))
    assert rows(store.networks()) == [
        (2016, 5, 1, "a", "b", 1),
        (2016, 5, 2, "a", "b", 1),
    ]


def test_link_history_merges_out_of_order_dates_atomically_and_idempotently(
    spark, tmp_path
):
    def make_batch(*links):
        return make_dataframe(
            spark, "date date, src int, dst int, weight bigint", links
        )

    history = LinkHistory(spark, tmp_path)
    assert history.merge(make_batch((may_date(5), 1, 2, 7))) == [may_date(5)]
    overlapping_df = make_batch(
        (MAY_1, 1, 2, 3), (MAY_1, 1, 3, 1), (may_date(5), 1, 2, 7)
    )
    with stop_at_call(Location, "publish_text", 1), pytest.raises(Stop):
        history.merge(overlapping_df)
    assert (rows(history.links()), history.merged_dates()) == (
        [(1, 2, may_date(5), may_date(5), 1, 7, 7)],
        [may_date(5)],
    )

    assert history.merge(overlapping_df) == [MAY_1]
    assert history.merge(overlapping_df) == []
    reopened = LinkHistory(spark, tmp_path)
    assert rows(reopened.links()) == [
        (1, 2, MAY_1, may_date(5), 2, 10, 7),
        (1, 3, MAY_1, MAY_1, 1, 1, 1),
    ]


def test_exported_ids_are_stable_across_failures_and_reruns(spark, tmp_path):
    torrents_by_day = {1: "mz", 2: "az", 3: "ab"}
    tables = {
        SIGHTINGS: [
            make_sighting(torrent, "p", day=day)
            for day in torrents_by_day
            for torrent in torrents_by_day[day]
        ],
        ACTIVITY: [("p", 2, 2016, 5, day) for day in torrents_by_day],
    }
    crawl = make_crawl(spark, tables)
    exporter = TorrentGraphExport(spark, tmp_path)
    with stop_at_call(EdgeTree, "write", 1), pytest.raises(Stop):
        exporter.export(crawl, Dates("2016-05-01"))
    for dates in (["2016-05-01"], ["2016-05-01", "2016-05-02", "2016-05-03"]):
        exporter.export(crawl, Dates(dates))
    assert rows(exporter.dictionary()) == [(1, "m"), (2, "z"), (3, "a"), (4, "b")]
    assert read_sorted_lines(tmp_path / "edges") == ["1\t2\t1", "2\t3\t1", "3\t4\t1"]
    assert rows(exporter.edges())[1] == (2016, 5, 2, 2, 3, "z", "a", 1)
