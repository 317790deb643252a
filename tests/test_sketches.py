"""Test sketch-based approximate queries against exact results."""

from collections import defaultdict

import pytest

from swarmlens.sketches import queries
from swarmlens.sketches.heavy_pairs import find_heavy_pairs
from tests.support import rows, require_sample_folder, select


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd" else require_sample_folder("sf0.01")


def test_audience_estimates_are_within_tolerance_at_every_rollup_level(spark, folder):
    exact = select(
        folder,
        """SELECT ['day', 'month', NULL, 'country', 'all'][bit_count(grouping(country, year, month, day)) + 1],
                  country, year, month, day, count(DISTINCT peeruid)
           FROM identified WHERE country <> 'null'
           GROUP BY GROUPING SETS ((country, year, month, day), (country, year, month), (country), ())""",
    )
    estimates = {
        row[:-1]: row[-1] for row in rows(queries.approx_audience_rollup(spark, folder))
    }
    assert estimates == pytest.approx({row[:-1]: row[-1] for row in exact}, rel=0.03)


def test_swarm_size_quantiles_are_within_rank_error(spark, folder):
    sizes_by_day = defaultdict(list)
    for *day, _, size in select(
        folder,
        "SELECT year, month, day, infohash, count(*) FROM peer_torrents GROUP BY ALL",
    ):
        sizes_by_day[tuple(day)].append(size)
    actual = rows(queries.approx_swarm_size_quantiles(spark, folder))
    assert [row[:4] for row in actual] == [
        (*day, level) for day in sorted(sizes_by_day) for level in (50, 75, 90, 99)
    ]
    for *day, percentile, swarm_count, peer_count in actual:
        exact = sizes_by_day[tuple(day)]
        assert swarm_count == len(exact) and peer_count in exact
        assert (
            sum(size < peer_count for size in exact) / swarm_count
            <= percentile / 100 + 0.001
        )
        assert (
            sum(size <= peer_count for size in exact) / swarm_count
            >= percentile / 100 - 0.001
        )


def test_similar_torrents_have_high_recall_and_no_false_positives(spark, folder):
    exact = select(
        folder,
        """WITH members AS (
               SELECT *, count(*) OVER (PARTITION BY infohash) AS size
               FROM (SELECT DISTINCT peeruid, infohash FROM eligible)
           )
           SELECT a.infohash, b.infohash, count(*) AS common, count(*) / (a.size + b.size - count(*)) AS jaccard
           FROM members a JOIN members b USING (peeruid) WHERE a.infohash < b.infohash
           GROUP BY a.infohash, b.infohash, a.size, b.size HAVING common >= 2 AND jaccard >= 0.25""",
    )
    actual = rows(queries.approx_similar_torrents(spark, folder))
    assert set(actual) <= set(exact)
    assert len(set(actual)) == len(actual) >= 0.95 * len(exact) > 0


def test_heavy_torrent_pairs_match_exact_result(spark, folder):
    exact = select(
        folder,
        """SELECT src, dst, (sum(count(*)) OVER ())::BIGINT AS total, count(*) FROM torrent_pairs
           GROUP BY src, dst QUALIFY 5000 * count(*) >= total""",
    )
    assert rows(queries.approx_heavy_torrent_pairs(spark, folder)) == sorted(exact)


def test_heavy_pairs_exclude_pair_of_frequent_nodes_just_below_threshold(spark):
    partner_expr = "if(id < 1000, 1, if(id < 1999, 2, id))"
    members = spark.range(10_000).selectExpr(
        "id", f"explode(array(if(id < 9000, 0, 2), {partner_expr})) AS node"
    )
    assert rows(find_heavy_pairs(members, ["id"], "node", one_in=10)) == [
        (0, 1, 10_000, 1000)
    ]
