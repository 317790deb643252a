"""Evaluate the models on held-out days and on synthetic data with known patterns."""

import datetime
import random
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest

from swarmlens import Crawl
from swarmlens.models import demand, queries, recommendations, recurrence
from swarmlens.models.anomalies import compute_anomaly_scores
from swarmlens.sources.periods import as_date
from swarmlens.sources.tables import ACTIVITY, SIGHTINGS
from tests.brute_force import adjacency, area_under_curve
from tests.made_up import make_crawl, make_dataframe, make_sighting
from tests.support import assert_same_table, rows, require_sample_folder, select

CUTOFF = queries.DEFAULT_CUTOFF


@pytest.fixture(scope="module")
def folder():
    return require_sample_folder("sf0.01")


def compute_auc(predictions):
    return area_under_curve(
        *(
            [row[-1] for row in predictions if row[-2] == label]
            for label in (True, False)
        )
    )


def query_recurrence_labels(folder, table, keys):
    return sorted(
        select(
            folder,
            f"""SELECT {keys}, bool_or(date BETWEEN DATE '2016-03-07' AND DATE '2016-03-13') FROM {table}
                GROUP BY ALL HAVING bool_or(date BETWEEN DATE '2016-02-29' AND DATE '2016-03-06')""",
        )
    )


def test_peer_return_predictions_meet_auc_threshold_and_are_calibrated(spark, folder):
    predictions = rows(queries.peer_return_prediction(spark, folder))
    assert [row[:-1] for row in predictions] == query_recurrence_labels(
        folder, "identified", "peeruid"
    )
    assert compute_auc(predictions) > 0.8
    assert np.mean(
        [probability - returned for _, returned, probability in predictions]
    ) == pytest.approx(0, abs=0.05)


def test_link_predictions_meet_auc_threshold(spark, folder):
    predictions = rows(queries.torrent_link_prediction(spark, folder))
    assert [row[:-1] for row in predictions] == query_recurrence_labels(
        folder, "torrent_pairs", "src, dst"
    )
    assert compute_auc(predictions) > 0.75


@pytest.mark.parametrize(
    "predict",
    [
        recurrence.predict_peer_returns,
        recurrence.predict_torrent_links,
        lambda crawl, cutoff, _: demand.forecast_peers(crawl, cutoff),
    ],
    ids=["returns", "links", "forecast"],
)
def test_future_data_does_not_leak_into_predictions(
    spark, odd_folder, tmp_path, predict
):
    crawl = Crawl.from_folder(spark, odd_folder)
    pre_cutoff_crawl = crawl.replacing(
        sightings=crawl.sightings.filter("year * 10000 + month * 100 + day < 20160307")
    )
    with_future, without_future = (
        predict(source, CUTOFF, tmp_path / name)
        .drop("returned", "linked_again", "peers")
        .toArrow()
        for name, source in (("all", crawl), ("past", pre_cutoff_crawl))
    )
    assert without_future.num_rows > 0
    assert_same_table(with_future, without_future)


@pytest.mark.parametrize(
    "predict",
    [
        recurrence.predict_peer_returns,
        partial(recurrence.predict_torrent_links, cap=None),
    ],
)
def test_long_term_history_increases_recurrence_probability(spark, tmp_path, predict):
    active_weeks = {f"regular{n}": range(-12, 1) for n in range(10)} | {
        f"passer{n}": [-2 - n % 2, -2] for n in range(10)
    }
    active_weeks |= {"veteran": [*range(-12, -5), -1], "newcomer": [-1]}
    sightings = [
        (
            f"{peer}/{torrent}",
            peer,
            1,
            "CH",
            *(as_date(CUTOFF) + datetime.timedelta(weeks=week)).timetuple()[:3],
            0,
        )
        for peer in active_weeks
        for week in active_weeks[peer]
        for torrent in "ab"
    ]
    predictions = rows(
        predict(make_crawl(spark, {SIGHTINGS: sightings}), CUTOFF, tmp_path / "model")
    )
    probabilities = {row[0].removesuffix("/a"): row[-1] for row in predictions}
    assert probabilities["veteran"] > probabilities["newcomer"] > 1e-6


def test_forecast_beats_seasonal_naive_baseline(spark, folder):
    counts_sql = "SELECT asnumber, date - DATE '2016-03-07', count(DISTINCT peeruid) FROM eligible WHERE asnumber <> 0"
    peer_counts = Counter(
        {
            (asnumber, day): count
            for asnumber, day, count in select(folder, f"{counts_sql} GROUP BY ALL")
        }
    )
    forecast = {
        (row.asnumber, row.day - 7): row
        for row in queries.as_demand_forecast(spark, folder).collect()
    }
    assert set(forecast) == {
        (asnumber, days_ahead)
        for asnumber, day in peer_counts
        if day < 0
        for days_ahead in range(7)
    }
    assert all(
        row.peers == peer_counts[key] and row.forecast >= 0
        for key, row in forecast.items()
    )
    naive_error = sum(
        abs(peer_counts[asnumber, day] - peer_counts[asnumber, day - 7])
        for asnumber, day in forecast
    )
    assert (
        sum(abs(row.peers - row.forecast) for row in forecast.values())
        < 0.9 * naive_error
    )


def test_recommendations_beat_popularity_baseline_on_held_out_days(spark, folder):
    train_torrents = defaultdict(set)
    holdout_torrents = defaultdict(set)
    memberships_sql = (
        f"SELECT peeruid, infohash, min(date) < '{CUTOFF}' FROM eligible GROUP BY ALL"
    )
    for peer, torrent, is_before_cutoff in select(folder, memberships_sql):
        (train_torrents if is_before_cutoff else holdout_torrents)[peer].add(torrent)
    peer_counts = Counter(
        torrent for torrents in train_torrents.values() for torrent in torrents
    )
    popularity_ranking = sorted(
        peer_counts, key=lambda torrent: (-peer_counts[torrent], torrent)
    )
    recommendations_by_peer = defaultdict(list)
    for peer, *entry in rows(queries.torrent_recommendations(spark, folder)):
        recommendations_by_peer[peer].append(entry)

    assert recommendations_by_peer.keys() == train_torrents.keys()
    hits = baseline_hits = 0
    for peer, entries in recommendations_by_peer.items():
        ranks, torrents, scores = zip(*entries)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(torrents) & peer_counts.keys() - train_torrents[peer]) == 10
        hits += len(holdout_torrents[peer].intersection(torrents))
        baseline_hits += len(
            holdout_torrents[peer].intersection(
                [t for t in popularity_ranking if t not in train_torrents[peer]][:10]
            )
        )
    assert hits > 1.5 * baseline_hits


def test_truncated_candidate_lists_yield_exact_top_k_recommendations(spark, tmp_path):
    rng = random.Random(2)
    torrents_by_peer = {
        f"p{peer}": {f"t{torrent}" for torrent in rng.sample(range(12), peer % 12 + 1)}
        for peer in range(24)
    }
    torrents_by_peer["loner"] = {""}
    memberships = [
        (peer, torrent, rng.random())
        for peer in torrents_by_peer
        for torrent in sorted(torrents_by_peer[peer])
    ]
    history_df = make_dataframe(
        spark, "peeruid string, infohash string, recency double", memberships
    )
    recommendations.fit(history_df, tmp_path)
    cooccurrence_rows, popularity_rows = (
        spark.read.parquet(f"{tmp_path}/{name}").collect()
        for name in ("companions", "popular")
    )

    expected = []
    for peer, seen_torrents in torrents_by_peer.items():
        candidates = sorted(
            (row.score, row.infohash)
            for row in popularity_rows
            + [row for row in cooccurrence_rows if row.taken in seen_torrents]
        )
        best_scores = {
            torrent: score
            for score, torrent in candidates
            if torrent not in seen_torrents
        }
        top_torrents = sorted(
            best_scores, key=lambda torrent: (-best_scores[torrent], torrent)
        )[:3]
        expected += [
            (peer, rank + 1, torrent, best_scores[torrent])
            for rank, torrent in enumerate(top_torrents)
        ]
    assert rows(recommendations.recommend(history_df, tmp_path, count=3)) == sorted(
        expected
    )

    recommendations.fit(history_df, tmp_path / "shallow", depth=6)
    assert spark.read.parquet(f"{tmp_path}/shallow/companions").count() == 6 * 12
    shallow_model_results = rows(
        recommendations.recommend(history_df, tmp_path / "shallow", count=3)
    )
    assert shallow_model_results == [
        (*row[:3], pytest.approx(row[3])) for row in sorted(expected)
    ]

    def sum_cooccurrence_weights(candidate, seen_torrent):
        return sum(
            recency
            for peer, torrent, recency in memberships
            if torrent == candidate and seen_torrent in torrents_by_peer[peer]
        )

    for row in cooccurrence_rows:
        prior = 20 * next(
            item.popularity for item in popularity_rows if item.infohash == row.infohash
        )
        total_weight = sum(
            sum_cooccurrence_weights(item.infohash, row.taken)
            for item in popularity_rows
            if item.infohash != row.taken
        )
        assert row.score == pytest.approx(
            (sum_cooccurrence_weights(row.infohash, row.taken) + prior)
            / (total_weight + 20)
        )


def test_usage_clusters_are_compact_with_correct_centroid_distances(spark, folder):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    hourly_counts_sql = "SELECT asnumber, hour, count(DISTINCT (peeruid, date)) FROM timed WHERE asnumber <> 0 GROUP BY ALL"
    for asnumber, hour, count in select(folder, hourly_counts_sql):
        hourly_counts[asnumber][hour] = count
    as_numbers, peer_hours, cluster_ids, distances = map(
        np.array, zip(*rows(queries.as_usage_clusters(spark, folder)))
    )
    assert dict(zip(as_numbers, peer_hours)) == {
        asn: counts.sum() for asn, counts in hourly_counts.items() if counts.sum() >= 50
    }

    profiles = (
        np.array([hourly_counts[asnumber] for asnumber in as_numbers])
        / peer_hours[:, None]
    )
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[range(len(as_numbers)), cluster_ids]
    )
    assert (centroid_distances.argmin(axis=1) == cluster_ids).all()
    assert (distances**2).sum() < 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_linked_torrents_have_more_similar_embeddings_than_unlinked(spark, folder):
    edges = select(folder, "SELECT DISTINCT src, dst, 1 FROM torrent_pairs")
    graph = adjacency(edges)
    embeddings = rows(queries.torrent_embeddings(spark, folder))
    assert [row[:2] for row in embeddings] == sorted(
        (torrent, len(graph[torrent])) for torrent in graph
    )
    vectors = np.array([row[2] for row in embeddings])
    assert vectors.shape[1] == 16 and np.linalg.norm(vectors, axis=1) == pytest.approx(
        1
    )

    is_linked = np.array(
        [[other[0] in graph[row[0]] for other in embeddings] for row in embeddings]
    )
    similarities = vectors @ vectors.T
    assert (
        area_under_curve(
            similarities[is_linked],
            similarities[~is_linked & ~np.eye(len(embeddings), dtype=bool)],
        )
        > 0.75
    )


def test_monitor_under_cap_ranks_among_top_anomalies(spark, folder):
    # Synthetic monitoring peer: active every hour on nine different torrents each day, with accurate activity counts.
    torrents = [
        torrent
        for (torrent,) in sorted(
            select(folder, "SELECT DISTINCT infohash FROM identified")
        )
    ]
    days = range(15, 30)
    sightings = [
        (torrents[9 * day + hour % 9], "monitor", 7, "CH", 2016, 2, day, hour)
        for day in days
        for hour in range(24)
    ]
    crawl = Crawl.from_folder(spark, folder)
    crawl = crawl.replacing(
        sightings=crawl.sightings.union(
            make_dataframe(spark, SIGHTINGS.schema, sightings)
        ),
        activity=crawl.activity.union(
            make_dataframe(
                spark, ACTIVITY.schema, [("monitor", 9, 2016, 2, day) for day in days]
            )
        ),
    )
    scores = compute_anomaly_scores(crawl).collect()
    assert (
        len(scores)
        == select(folder, "SELECT count(DISTINCT peeruid) + 1 FROM identified")[0][0]
    )
    ranked_peers = sorted(
        (row for row in scores if row.under_cap), key=lambda row: -row.score
    )
    assert "monitor" in [
        row.peeruid for row in ranked_peers[: len(ranked_peers) // 200]
    ]


def test_under_cap_and_admitted_days_are_derived_from_activity_feed(spark):
    activity_counts = {
        "honest": [[2], [2]],
        "unreported": [[], [0]],
        "heavy": [[500], [500]],
        "stale": [[500], [500, 3]],
    }
    tables = {
        SIGHTINGS: [
            make_sighting("h", peer, day=day)
            for peer in activity_counts
            for day in (1, 2)
        ],
        ACTIVITY: [
            (peer, n, 2016, 5, day + 1)
            for peer in activity_counts
            for day in (0, 1)
            for n in activity_counts[peer][day]
        ],
    }
    flags_df = compute_anomaly_scores(make_crawl(spark, tables)).select(
        "peeruid", "under_cap", "admitted_days"
    )
    assert rows(flags_df) == [
        ("heavy", False, 0),
        ("honest", True, 2),
        ("stale", True, 1),
        ("unreported", False, 0),
    ]


def test_blocklisted_peers_score_higher_than_other_peers_under_cap(spark, folder):
    blocklisted_peers = {
        peer for (peer,) in select(folder, "SELECT peeruid FROM blocklist")
    }
    crawl = Crawl.from_folder(spark, folder, sightings=f"{folder}/sighting_log.parquet")
    scores = compute_anomaly_scores(crawl).filter("under_cap").collect()
    assert (
        compute_auc([(row.peeruid in blocklisted_peers, row.score) for row in scores])
        > 0.85
    )
