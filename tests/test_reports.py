"""Test report boundary conditions on crawls small enough to verify by hand."""

import datetime

import pytest

from swarmlens import Dates
from swarmlens.reports import peers, quality, torrents, traffic
from swarmlens.sources.tables import ACTIVITY, REPORTS, SIGHTINGS, TORRENTS
from tests.made_up import MAY_1, make_crawl, make_sighting
from tests.support import rows


def may(day):
    return MAY_1 + datetime.timedelta(day - 1)


def make_crawl_with_defaults(spark, sightings, reports=()):
    """Build a crawl in which every observed peer is within the cap and every torrent is 1 GiB."""
    activity = {
        (peer, 1, year, month, day) for _, peer, _, _, year, month, day, _ in sightings
    }
    catalog = {(row[0], 1.0, "GB") for row in sightings}
    return make_crawl(
        spark,
        {SIGHTINGS: sightings, ACTIVITY: activity, TORRENTS: catalog, REPORTS: reports},
    )


def test_transition_requires_gap_of_1_to_48_hours_inclusive(spark):
    first_seen = {
        "first": (1, 23),
        "same_hour": (1, 23),
        "after_48": (3, 23),
        "after_49": (4, 0),
    }
    sightings = [
        make_sighting(torrent, "p", day=day, hour=hour)
        for torrent, (day, hour) in first_seen.items()
    ]
    sightings.append(make_sighting("first", "p", day=3, hour=5))
    assert rows(
        torrents.build_transition_network(make_crawl_with_defaults(spark, sightings))
    ) == [
        ("after_48", "after_49", 1, 1.0),
        ("first", "after_48", 1, 48.0),
        ("same_hour", "after_48", 1, 48.0),
    ]


def test_spike_requires_over_three_times_median_and_at_least_ten_peers(spark):
    baseline = [0, 0, 3, 4, 9, 9, 9]
    demand = {
        1: [*baseline, 12],
        2: [*baseline, 13],
        3: [1] * 7 + [9],
        4: [0] * 7 + [10],
    }
    sightings = [
        make_sighting("h", f"{asnumber}/{peer}", asnumber, day=day)
        for asnumber, counts in demand.items()
        for day, count in enumerate(counts, 1)
        for peer in range(count)
    ]
    assert rows(
        traffic.detect_demand_spikes(make_crawl_with_defaults(spark, sightings))
    ) == [(may(8), 2, 13, 4), (may(8), 4, 10, 0)]
    with_outage = [row for row in sightings if row[6] != 2]
    assert (
        rows(traffic.detect_demand_spikes(make_crawl_with_defaults(spark, with_outage)))
        == []
    )


@pytest.mark.parametrize("hours, p95_of_rare_as", [(19, 0.5), (20, 0.0), (21, 0.0)])
def test_p95_excludes_top_five_percent_of_hours(spark, hours, p95_of_rare_as):
    """AS 1 shares a swarm with hour + 1 peers of AS 2, so it downloads (hour + 1) / (hour + 2) GiB. AS 3 appears once."""
    sightings = [make_sighting("h", "p", 1, hour=hour) for hour in range(hours)]
    sightings += [
        make_sighting("h", f"q{peer}", 2, hour=hour)
        for hour in range(hours)
        for peer in range(hour + 1)
    ]
    sightings += [make_sighting("other", "r", 3), make_sighting("other", "s", 4)]
    as1_row, _, as3_row, _ = rows(
        traffic.compute_peak_hours(make_crawl_with_defaults(spark, sightings))
    )
    rank = {19: 19, 20: 19, 21: 20}[hours]
    assert as1_row == (
        2016,
        5,
        1,
        hours,
        pytest.approx(hours / (hours + 1)),
        pytest.approx(rank / (rank + 1)),
    )
    assert as3_row == (2016, 5, 3, hours, 0.5, p95_of_rare_as)


def test_half_life_is_null_unless_reached_by_last_day(spark):
    daily_sizes = {
        "exactly_half": [4, 3, 2],
        "never": [4, 4, 3],
        "peaks_last": [1, 1, 2],
        "vanishes": [1, 0, 1],
    }
    sightings = [
        make_sighting(torrent, f"p{peer}", day=day)
        for torrent, counts in daily_sizes.items()
        for day, count in enumerate(counts, 1)
        for peer in range(count)
    ]
    assert rows(
        torrents.compute_swarm_lifecycles(
            make_crawl_with_defaults(spark, sightings)
        ).drop("first_date", "last_date")
    ) == [
        ("exactly_half", 3, 4, 4, may(1), 2),
        ("never", 3, 4, 4, may(1), None),
        ("peaks_last", 3, 2, 2, may(3), None),
        ("vanishes", 2, 1, 1, may(1), 1),
    ]


def test_frequent_triples_require_min_support_of_five(spark):
    baskets = ["abcd"] * 4 + ["abc", "ab", "a", "z"]
    sightings = [
        make_sighting(torrent, f"p{n}", day=1 + i)
        for n, basket in enumerate(baskets)
        for i, torrent in enumerate(basket)
    ]
    lift = 5 * 8 * 8 / (7 * 6 * 5)
    assert rows(
        torrents.find_frequent_triples(make_crawl_with_defaults(spark, sightings))
    ) == [("a", "b", "c", 5, pytest.approx(lift), 1.0)]


def test_similar_peers_require_five_common_torrents_and_jaccard_of_one_half(spark):
    torrents_by_peer = {"p": "abcdefg", "q": "abcdexyz", "r": "abcdeuvwt", "s": "abcd"}
    sightings = [
        make_sighting(torrent, peer)
        for peer in torrents_by_peer
        for torrent in torrents_by_peer[peer]
    ]
    assert rows(
        peers.find_similar_peers(make_crawl_with_defaults(spark, sightings))
    ) == [("p", "q", 5, 0.5)]


def test_top_torrents_by_link_sums_over_days_and_breaks_ties_by_infohash(spark):
    days = {"c": (1, 2), "a": (1,), "d": (3,), "b": (2,)}
    sightings = [
        make_sighting(t, f"p{asnumber}", asnumber, day=day)
        for t in days
        for day in days[t]
        for asnumber in (9, 10)
    ]
    assert rows(
        traffic.rank_torrents_by_link(make_crawl_with_defaults(spark, sightings))
    ) == [
        (9, 10, 1, "c", 1.0, 2.5),
        (9, 10, 2, "a", 0.5, 2.5),
        (9, 10, 3, "b", 0.5, 2.5),
    ]


def test_day_readiness_requires_all_24_hours_and_valid_report(spark):
    hours = {1: range(24), 2: range(1, 25), 3: range(24)}
    sightings = [
        make_sighting("h", "p", day=day, hour=hour)
        for day in hours
        for hour in hours[day]
    ]
    sightings.append(make_sighting(None, None))
    reports = [
        (None, 1, 1, total, 2016, 5, day) for day, total in ((1, 2), (2, 2), (3, 0))
    ]
    audit = quality.audit_period(
        make_crawl_with_defaults(spark, sightings, reports).during(
            Dates(map(may, range(1, 5)))
        )
    )
    assert rows(audit) == [
        (may(1), 25, 2, 1, 24, 1, 1, True),
        (may(2), 24, 1, 1, 23, 1, 1, False),
        (may(3), 24, 1, 0, 24, 1, 1, False),
        (may(4), 0, 0, 0, 0, 0, 0, False),
    ]
