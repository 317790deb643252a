"""Tests that shuffle-heavy jobs use integer torrent IDs instead of infohashes."""

import pytest

from swarmlens.cli import get_standard_queries
from swarmlens.incremental.export import TorrentGraphExport
from swarmlens.models import recommendations
from swarmlens.plans import sightings
from swarmlens.plans.torrent_numbers import TorrentIndexer
from swarmlens.sources.periods import ALL_TIME
from swarmlens.sources.tables import SIGHTINGS
from tests.made_up import make_dataframe, make_sighting
from tests.support import Stop, executed_plans, rows, get_shuffle_columns


@pytest.fixture
def stop_at_admission(monkeypatch):
    """Patch `sightings.admit` to raise `Stop` with the data type of the memberships' infohash column."""

    def raise_with_infohash_type(memberships, *_):
        raise Stop(dict(memberships.dtypes)["infohash"])

    monkeypatch.setattr(sightings, "admit", raise_with_infohash_type)


def test_ids_preserve_string_sort_order_and_round_trip(spark, small_crawl):
    infohashes = ["", " a", "A", "a", "a ", "é"]
    sighting_rows = [
        make_sighting(infohash, "p") for infohash in (*infohashes, *infohashes)
    ]
    indexer = TorrentIndexer(
        small_crawl.replacing(
            sightings=make_dataframe(spark, SIGHTINGS.schema, sighting_rows)
        )
    )
    assert rows(indexer.names) == list(enumerate(infohashes, 1))
    assert rows(indexer.decode(indexer.crawl.sightings, "infohash")) == sorted(
        sighting_rows
    )
    assert rows(
        indexer.decode(
            make_dataframe(spark, "a bigint, b bigint", [(None, 3)]), "a", "b"
        )
    ) == [(None, "A")]


@pytest.mark.parametrize(
    "name",
    [
        "community_evolution",
        "torrent_recommendations",
        "torrent_embeddings",
        "torrent_bundles",
        "torrent_succession",
        "torrent_communities",
        "torrent_spanning_forest",
        "torrent_components_daily",
    ],
)
def test_queries_encode_infohashes_before_pairing(
    spark, small_crawl, stop_at_admission, name
):
    with pytest.raises(Stop, match="bigint"):
        get_standard_queries()[name](spark, small_crawl)


def test_recommendation_candidates_are_shuffled_as_arrays(spark, tmp_path):
    interactions = [
        (f"p{peer}", peer + offset, 1.0) for peer in range(8) for offset in range(2)
    ]
    history_df = make_dataframe(
        spark, "peeruid string, infohash bigint, recency double", interactions
    )
    recommendations.fit(history_df, tmp_path)
    with executed_plans(spark) as plans:
        top_recommendations = rows(
            recommendations.recommend(history_df, tmp_path, count=2)
        )
    assert len(top_recommendations) == 16 and top_recommendations[0][:3] == ("p0", 1, 2)
    assert not any(
        {"peeruid", "infohash"} <= columns for columns in get_shuffle_columns(plans)
    )


def test_export_encodes_infohashes_before_pairing(
    spark, small_crawl, stop_at_admission, tmp_path
):
    with pytest.raises(Stop, match="bigint"):
        TorrentGraphExport(spark, tmp_path).export(small_crawl, ALL_TIME)
