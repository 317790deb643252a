"""Test the output of the network jobs."""

import pytest

from swarmlens import Crawl
from swarmlens.ingest.derived_tables import write_activity
from swarmlens.networks.cooccurrence import country_network
from swarmlens.networks.suite import SUITE, write_daily_suite
from tests.made_up import make_small_tables, write_tables
from tests.support import list_data_files, rows

MAY_PARTITION_PATH = "max_torrents=2/year=2016/month=5"


def list_output_folders(output_path):
    return {name.rpartition("/")[0] for name in list_data_files(output_path)}


def test_daily_suite_reports_zeros_for_day_without_edges(small_crawl, tmp_path):
    summary_df = write_daily_suite(small_crawl, "2016-05-02", tmp_path, cap=2)
    assert rows(summary_df) == [(name, 0, 0, 0.0) for name in sorted(SUITE)]


def test_derived_activity_can_replace_activity_feed(spark, tmp_path):
    folder = write_tables(tmp_path / "tables", make_small_tables())
    write_activity(Crawl.from_folder(spark, folder), tmp_path / "activity")
    network_df = country_network(
        Crawl.from_folder(spark, folder, activity=tmp_path / "activity"), 2
    )
    # The sightings show p9 on only one torrent and p3 active on day 2, so both are now eligible.
    assert [(date.day, *edge) for date, *edge in rows(network_df)] == [
        (1, "CH", "DE", 2),
        (1, "CH", "US", 2),
        (1, "DE", "US", 2),
        (2, "CH", "DE", 1),
    ]
