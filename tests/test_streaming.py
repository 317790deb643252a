"""Test the streaming jobs one micro-batch at a time, including recovery from mid-batch failures."""

import os
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from swarmlens import workspace
from swarmlens.sources.files import Location
from swarmlens.sources.tables import ACTIVITY, EDGE_LINES, REPORTS, SIGHTINGS, TORRENTS
from swarmlens.streaming.closed_hours import ClosedHourGraphs
from swarmlens.streaming.networks import (
    LiveAsTraffic,
    LiveEdgeMerge,
    LiveTorrentNetwork,
)
from swarmlens.streaming.peers import CapAlerts, PeerSessions
from swarmlens.streaming.swarms import HourlySwarmSizes, LeecherDemand
from swarmlens.workspace import Stored
from tests.made_up import MAY_1, make_arrow_table, make_dataframe, make_sighting
from tests.support import Stop, executed_plans, rows, get_shuffle_columns, stop_at_call


class Inbox:
    """Test harness that feeds a streaming job through one input folder per table."""

    def __init__(self, spark, folder, job, *tables):
        self.spark, self.job = spark, job
        self.folders = {table: folder / table.name for table in tables}
        for path in self.folders.values():
            path.mkdir()

    def deliver(self, *records_per_table, stop=None):
        """Write one file per table, process all available input, and return the result without year and month.

        If ``stop`` is given, first run the job with that failure injected, then restart it.
        """
        self.land(*records_per_table)
        if stop:
            with stop, pytest.raises(StreamingQueryException, match="Stop"):
                self.run()
        self.run()
        return rows(self.job.result().drop("year", "month"))

    def land(self, *records_per_table):
        for (table, folder), records in zip(self.folders.items(), records_per_table):
            pq.write_table(
                make_arrow_table(table.schema, records),
                folder / f"{len(list(folder.iterdir()))}.parquet",
            )

    def run(self):
        self.job.start(
            *(
                table.stream(self.spark, folder)
                for table, folder in self.folders.items()
            )
        ).awaitTermination()


def stop_before_commit(commit_number):
    return stop_at_call(Location, "publish_text", commit_number)


def stop_after_all_commits():
    return stop_at_call(Stored, "discard", 1)


@contextmanager
def unreadable(paths):
    """Temporarily corrupt the given files so that reading any of them fails."""
    originals = {path: (path.read_bytes(), path.stat()) for path in paths}

    def overwrite_preserving_timestamps(path, content, file_stat):
        path.write_bytes(content)
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    for path, (content, file_stat) in originals.items():
        overwrite_preserving_timestamps(path, bytes(len(content)), file_stat)
    yield originals
    for path, (content, file_stat) in originals.items():
        overwrite_preserving_timestamps(path, content, file_stat)


def test_swarm_sizes_deduplicate_across_batches(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, HourlySwarmSizes(spark, tmp_path / "out"), SIGHTINGS)
    assert inbox.deliver([make_sighting("h", "p", 0, "null")] * 2) == [
        (1, 0, "h", 1, 0, 0)
    ]
    second_batch = [
        make_sighting("h", "p", 7, "7"),
        make_sighting("h", "7", 7, "DE"),
        *(make_sighting("h", "p", hour=h) for h in (1, 24)),
    ]
    assert inbox.deliver(second_batch, stop=stop_after_all_commits()) == [
        (1, 0, "h", 2, 1, 2),
        (1, 1, "h", 1, 1, 1),
    ]


def test_late_rows_are_counted_without_state_store_or_reading_other_dates(
    spark, tmp_path
):
    inbox = Inbox(spark, tmp_path, HourlySwarmSizes(spark, tmp_path / "out"), SIGHTINGS)
    inbox.deliver([make_sighting("h", "p", day=day) for day in (1, 18, 20)])
    inbox.land([make_sighting("h", peer, day=day) for peer in "pq" for day in (1, 18)])
    with unreadable(
        tmp_path.glob(f"out/*/data/*/*={MAY_1.toordinal() + 19}/part-*")
    ) as corrupted_files:
        inbox.run()
    assert (
        len(corrupted_files) == 2 and not (tmp_path / "out/checkpoint/state").exists()
    )
    assert rows(inbox.job.result().select("day", "peers")) == [(1, 2), (18, 2), (20, 1)]


def test_leecher_demand_handles_either_stream_arriving_first(spark, tmp_path):
    inbox = Inbox(
        spark, tmp_path, LeecherDemand(spark, tmp_path / "out"), SIGHTINGS, REPORTS
    )
    report = ("b", 1, 3, 4, 2016, 5, 1)
    assert inbox.deliver([make_sighting("a", "p")], [report]) == []
    sightings = [
        make_sighting("a", "p"),
        make_sighting("b", "p"),
        make_sighting("b", "q"),
    ]
    demand = inbox.deliver(
        sightings, [report, ("a", None, 5, 5, 2016, 5, 1)], stop=stop_before_commit(1)
    )
    assert demand == [(1, "a", 1, 0, 5, 0.0), (1, "b", 2, 2, 6, 1.5)]


def test_edges_are_retracted_when_peer_exceeds_cap(spark, tmp_path):
    inbox = Inbox(
        spark, tmp_path, LiveTorrentNetwork(spark, tmp_path / "out", cap=3), SIGHTINGS
    )
    first_batch = [make_sighting(torrent, "p") for torrent in "abc"] + [
        make_sighting("a", "q")
    ]
    assert inbox.deliver(first_batch) == [
        (1, "a", "b", 1),
        (1, "a", "c", 1),
        (1, "b", "c", 1),
    ]
    assert inbox.deliver(
        [make_sighting("d", "p"), make_sighting("b", "q")], stop=stop_before_commit(2)
    ) == [(1, "a", "b", 1)]
    last_batch = [make_sighting("e", "p"), make_sighting("c", "q")]
    assert inbox.deliver(last_batch) == [
        (1, "a", "b", 1),
        (1, "a", "c", 1),
        (1, "b", "c", 1),
    ]


def test_edge_weights_are_recomputed_for_new_peers_and_updated_torrent_size(
    spark, small_crawl, tmp_path
):
    crawls = [small_crawl]
    inbox = Inbox(
        spark,
        tmp_path,
        LiveAsTraffic(spark, tmp_path / "out", lambda: crawls[-1], cap=2),
        SIGHTINGS,
    )
    first_batch = [
        make_sighting("h1", "p1", 9),
        make_sighting("h1", "p3", 10),
        make_sighting("h1", "p9", 12),
    ]
    assert inbox.deliver(first_batch) == [(1, 9, 10, 1.0)]
    second_batch = [
        make_sighting("h1", "p1", 9),
        make_sighting("h1", "p4", 11),
        make_sighting("h1", "p7", 11),
    ]
    assert inbox.deliver(second_batch, stop=stop_before_commit(2)) == [
        (1, 9, 10, 0.5),
        (1, 9, 11, 1.0),
        (1, 10, 11, 1.0),
    ]
    crawls.append(
        small_crawl.replacing(
            torrents=make_dataframe(spark, TORRENTS.schema, [("h1", 4.0, "GB")])
        )
    )
    assert inbox.deliver([make_sighting("h1", "p9", 13)]) == [
        (1, 9, 10, 1.0),
        (1, 9, 11, 2.0),
        (1, 10, 11, 2.0),
    ]


def test_peer_is_counted_when_activity_row_arrives_even_after_failure(
    spark, small_crawl, tmp_path
):
    activity = small_crawl.activity
    crawls = [small_crawl.replacing(activity=activity.filter("peeruid = 'p1'"))]
    inbox = Inbox(
        spark,
        tmp_path,
        LiveAsTraffic(spark, tmp_path / "out", lambda: crawls[-1], cap=2),
        SIGHTINGS,
    )
    assert (
        inbox.deliver(
            [
                make_sighting("h1", "p1", 9),
                make_sighting("h1", "p3", 10),
                make_sighting("h1", "p4", 10),
            ]
        )
        == []
    )

    crawls.append(small_crawl.replacing(activity=activity.filter("peeruid <> 'p4'")))
    inbox.land([make_sighting("h2", "p1", 9, day=2)])
    with stop_before_commit(3), pytest.raises(StreamingQueryException, match="Stop"):
        inbox.run()
    crawls.append(small_crawl)
    assert inbox.deliver() == [(1, 9, 10, 1.0)]
    assert inbox.deliver([make_sighting("h1", "p3", 10)]) == [
        (1, 9, 10, pytest.approx(4 / 3))
    ]


def test_activity_rows_arriving_weeks_late_or_after_last_batch_are_applied(
    spark, small_crawl, tmp_path
):
    activity = small_crawl.activity
    crawls = [small_crawl.replacing(activity=activity.filter("peeruid = 'p1'"))]
    job = LiveAsTraffic(spark, tmp_path / "out", lambda: crawls[-1], cap=2)
    inbox = Inbox(spark, tmp_path, job, SIGHTINGS)
    assert (
        inbox.deliver(
            [
                make_sighting("h1", "p1", 9),
                make_sighting("h1", "p3", 10),
                make_sighting("h1", "p4", 10),
            ]
        )
        == []
    )
    crawls.append(small_crawl.replacing(activity=activity.filter("peeruid <> 'p4'")))
    assert inbox.deliver([make_sighting("h2", "p1", 9, day=25)]) == [(1, 9, 10, 1.0)]

    crawls.append(small_crawl)
    with stop_before_commit(2), pytest.raises(Stop):
        job.finish()
    job.finish()
    assert inbox.deliver() == [(1, 9, 10, pytest.approx(4 / 3))]
    assert inbox.deliver([make_sighting("h1", "p7", 11)]) == [
        (1, src, dst, pytest.approx(weight))
        for src, dst, weight in [(9, 10, 1.0), (9, 11, 0.5), (10, 11, 1.0)]
    ]


def test_batch_reads_only_dates_with_new_sightings_or_changed_activity(
    spark, small_crawl, tmp_path
):
    activity_path = tmp_path / "the feed"

    def write_activity(day, filename, *peers):
        (folder := activity_path / f"year=2016/month=5/day={day}").mkdir(
            parents=True, exist_ok=True
        )
        pq.write_table(
            make_arrow_table(
                "peeruid string, shared bigint", [(peer, 1) for peer in peers]
            ),
            folder / filename,
        )
        return folder / filename

    def list_partition_files(day):
        state_files = tmp_path.glob(
            f"out/*/data/*/*={MAY_1.toordinal() + day - 1}/part-*"
        )
        return [*state_files, *activity_path.glob(f"*/*/day={day}/*")]

    def load_crawl():
        return small_crawl.replacing(
            activity=spark.read.schema(ACTIVITY.schema).parquet(str(activity_path))
        )

    inbox = Inbox(
        spark, tmp_path, LiveAsTraffic(spark, tmp_path / "out", load_crawl), SIGHTINGS
    )
    for day in (1, 2):
        write_activity(day, "first", "p")
    assert (
        inbox.deliver(
            [
                make_sighting("h1", *peer, day=day)
                for peer in (("p", 9), ("q", 10))
                for day in (1, 2)
            ]
        )
        == []
    )

    os.utime(write_activity(1, "moved in with an old time", "q"), (0, 1000))
    inbox.land([make_sighting("h1", "p", 9, day=20)])
    with unreadable(list_partition_files(2)) as corrupted_files:
        with stop_before_commit(3), pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            inbox.run()
        inbox.run()
    assert len(corrupted_files) >= 3 and inbox.deliver() == [(1, 9, 10, 1.0)]

    write_activity(2, "first", "p", "q")
    with unreadable(list_partition_files(1)):
        inbox.job.finish()
    assert inbox.deliver() == [(1, 9, 10, 1.0), (2, 9, 10, 1.0)]


@pytest.mark.parametrize(
    "create, table, record, total",
    [
        (LiveEdgeMerge, EDGE_LINES, lambda key, _: ("f", f"0\t{key}\t1"), "lines"),
        (
            PeerSessions,
            SIGHTINGS,
            lambda key, hour: make_sighting("h", f"p{key}", hour=hour),
            "span_hours",
        ),
    ],
)
def test_small_batch_prunes_unaffected_buckets(
    spark, tmp_path, create, table, record, total
):
    inbox = Inbox(spark, tmp_path, create(spark, tmp_path / "out", buckets=4), table)
    inbox.deliver([record(1, 0)])
    (target_bucket,) = (path.name for path in tmp_path.glob("out/*/data/*/bucket=*"))
    inbox.deliver([record(key, 0) for key in range(2, 41)])
    inbox.land([record(1, 1)])
    state_files = tmp_path.glob("out/*/data/*/bucket=*/part-*")
    with unreadable(
        path for path in state_files if path.parent.name != target_bucket
    ) as corrupted_files:
        inbox.run()
    assert len(corrupted_files) == 3 and rows(
        inbox.job.result().groupBy(total).count()
    ) == [(1, 39), (2, 1)]
    with pytest.raises(ValueError, match="has 4 buckets"):
        create(spark, tmp_path / "out", buckets=5).result()


def test_late_sighting_merges_sessions_across_midnight(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, PeerSessions(spark, tmp_path / "out"), SIGHTINGS)
    first_batch = [
        make_sighting("a", "p", hour=5),
        make_sighting("a", "p", hour=20),
        make_sighting("b", "p", hour=22),
    ]
    first_batch.append(make_sighting("a", "p", day=2, hour=2))
    assert [row[2:] for row in inbox.deliver(first_batch)] == [
        (5, 1, 1),
        (20, 3, 2),
        (2, 1, 1),
    ]
    merged = inbox.deliver(
        [make_sighting("c", "p", day=2, hour=0)], stop=stop_before_commit(2)
    )
    assert merged == [("p", MAY_1, 5, 1, 1), ("p", MAY_1, 20, 7, 3)]
    extended = inbox.deliver(
        [make_sighting("a", "p", day=2, hour=4), make_sighting("z", "p", hour=3)]
    )
    assert extended == [("p", MAY_1, 3, 3, 2), ("p", MAY_1, 20, 9, 3)]


def test_cap_alert_fires_immediately_and_is_backdated_by_late_row(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, CapAlerts(spark, tmp_path / "out", cap=2), SIGHTINGS)
    assert (
        inbox.deliver(
            [
                make_sighting("a", "p", hour=1),
                make_sighting("b", "p", hour=2),
                make_sighting("c", "p", day=2),
            ]
        )
        == []
    )
    assert inbox.deliver(
        [make_sighting("c", "p", hour=9), make_sighting("d", "p", hour=12)]
    ) == [("p", 1, 4, 9)]
    assert inbox.deliver(
        [make_sighting("d", "p", hour=4)], stop=stop_before_commit(2)
    ) == [("p", 1, 4, 4)]


def test_edge_merge_counts_duplicate_lines_and_is_idempotent_on_replay(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, LiveEdgeMerge(spark, tmp_path / "out"), EDGE_LINES)
    assert inbox.deliver([("f", "1\t2\t0.5"), ("f", "3\t3\t1")]) == [
        (1, 2, 0.5, 0.5, 1)
    ]
    # The last line is intentionally malformed.
    lines = [("g", "1\t2\t0.5"), ("g", "2\t1\t-3"), ("g", "1,2,3")]
    assert inbox.deliver(lines, stop=stop_after_all_commits()) == [(1, 2, -2.0, 0.5, 3)]
    assert rows(inbox.job.quarantined()) == [("g", "1,2,3", "too_few_fields")]


def crowd(hour, year=2016):
    """Return sightings from enough peers to reach quorum for an hour on 1 May, in a swarm that adds no traffic."""
    return [
        ("unlisted", f"witness{number}", 9, "CH", year, 5, 1, hour)
        for number in range(5)
    ]


def test_sighting_without_activity_row_at_hour_close_is_unreported_and_not_counted(
    spark, small_crawl, tmp_path
):
    crawls = [
        small_crawl.replacing(activity=small_crawl.activity.filter("peeruid <> 'p7'"))
    ]
    job = ClosedHourGraphs(spark, tmp_path / "out", lambda: crawls[-1], cap=2)
    unmatched = make_sighting("h1", "p7", 11)
    Inbox(spark, tmp_path, job, SIGHTINGS).deliver(
        [make_sighting("h1", "p1", 9), make_sighting("h1", "p3", 10), unmatched]
    )
    with stop_before_commit(2), pytest.raises(Stop):
        job.finish()
    assert rows(job.unreported()) == []
    crawls.append(small_crawl)
    job.finish()
    assert rows(job.unreported()) == [unmatched] and rows(job.result()) == [
        (2016, 5, 1, 0, 9, 10, 0.75)
    ]


def test_outlier_timestamps_do_not_advance_watermark_even_in_separate_batch(
    spark, small_crawl, tmp_path
):
    job = ClosedHourGraphs(
        spark, tmp_path / "out", lambda: small_crawl, cap=2, grace_hours=2
    )
    inbox = Inbox(spark, tmp_path, job, SIGHTINGS)
    inbox.deliver([*crowd(0, year=2099), crowd(0, year=2020)[0]])
    inbox.deliver([make_sighting("h1", "p1", 9), *crowd(0)])
    inbox.deliver(crowd(0, year=2020))

    inbox.land([make_sighting("h1", "p3", 10)])
    with stop_before_commit(2), pytest.raises(StreamingQueryException, match="Stop"):
        inbox.run()
    with pytest.raises(RuntimeError, match="halfway"):
        job.finish()
    assert inbox.deliver() == [] == rows(job.too_late())
    job.finish()
    assert rows(job.result()) == [(2016, 5, 1, 0, 9, 10, 0.75)]


def get_second_batch_shuffles(spark, folder, job, *extra_tables):
    inbox = Inbox(spark, folder, job, SIGHTINGS, *extra_tables)
    inbox.deliver(
        [
            make_sighting("h1", "p1", 9),
            make_sighting("h2", "p1", 9),
            make_sighting("h1", "p3", 10),
        ]
    )
    inbox.land(
        [
            make_sighting("h1", "p4", 11),
            make_sighting("h2", "p3", 10),
            make_sighting("h1", "p3", 10),
        ]
    )
    with executed_plans(spark) as plans:
        inbox.run()
    return get_shuffle_columns(plans)


def test_live_traffic_shuffles_new_and_stored_edges_once_each(
    spark, small_crawl, tmp_path
):
    shuffles = get_second_batch_shuffles(
        spark, tmp_path, LiveAsTraffic(spark, tmp_path / "out", lambda: small_crawl)
    )
    assert sum("src" in columns for columns in shuffles) == 2


def test_swarm_sizes_shuffle_sightings_once_and_never_as_exploded_members(
    spark, tmp_path
):
    shuffles = get_second_batch_shuffles(
        spark, tmp_path, HourlySwarmSizes(spark, tmp_path / "out")
    )
    assert [
        sum(name in columns for columns in shuffles) for name in ("peeruid", "member")
    ] == [1, 0]


def test_session_rebuild_shuffles_stored_sightings_once(spark, tmp_path):
    shuffles = get_second_batch_shuffles(
        spark, tmp_path, PeerSessions(spark, tmp_path / "out")
    )
    assert (
        sum("infohash" in columns and "date" not in columns for columns in shuffles)
        == 1
    )


def test_live_torrent_network_counts_and_pairs_torrents_without_self_join(
    spark, tmp_path
):
    shuffles = get_second_batch_shuffles(
        spark, tmp_path, LiveTorrentNetwork(spark, tmp_path / "out")
    )
    assert sum("src" in columns for columns in shuffles) == 2
    assert all("infohash" in columns for columns in shuffles if "peeruid" in columns)


def test_closed_hours_are_published_without_shuffling_edges(
    spark, small_crawl, tmp_path
):
    job = ClosedHourGraphs(spark, tmp_path / "out", lambda: small_crawl, cap=2)
    Inbox(spark, tmp_path, job, SIGHTINGS).deliver(
        [make_sighting("h1", "p1", 9), make_sighting("h1", "p3", 10)]
    )
    with executed_plans(spark) as plans:
        job.finish()
    assert job.result().count() == 1 and not any(
        "src" in columns for columns in get_shuffle_columns(plans)
    )


def test_deduplication_parallelism_scales_with_batch_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "_STORED_BYTES_PER_TASK", 1000, raising=False)
    inbox = Inbox(
        spark, tmp_path, LeecherDemand(spark, tmp_path / "out"), SIGHTINGS, REPORTS
    )
    demand = inbox.deliver(
        [make_sighting("a", f"p{peer}") for peer in range(2000)] * 2,
        [("a", 1, 1, 2, 2016, 5, 1)],
    )
    assert demand == [(1, "a", 2000, 1, 1, 1000.0)]
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("out/memberships/data/*/*/part-*")
        )
        < 400
    )


def test_cap_alerts_read_swarm_joins_only_for_peers_that_may_exceed_cap(
    spark, tmp_path, monkeypatch
):
    job = CapAlerts(spark, tmp_path / "out", cap=2)
    requested_peers = []
    original_read = job._joins.read

    def read_spy(*args, matching=None, **kwargs):
        requested_peers.extend(
            [] if matching is None else rows(matching.select("peeruid"))
        )
        return original_read(*args, matching=matching, **kwargs)

    monkeypatch.setattr(job._joins, "read", read_spy)
    sightings = [
        make_sighting(torrent, peer)
        for peer, torrents in (("p", "abc"), ("q", "ab"))
        for torrent in torrents
    ]
    assert Inbox(spark, tmp_path, job, SIGHTINGS).deliver(sightings) == [("p", 1, 3, 0)]
    assert requested_peers == [("p",)]
