"""Test the co-occurrence networks on small inputs with hand-computed results."""

import pytest
from swarmlens.networks import cooccurrence
from tests.made_up import MAY_1
from tests.support import rows

PLACES_SCHEMA = "date date, infohash string, asnumber int, peers bigint"


def weights(edges_df):
    return {tuple(row[:-1]): row[-1] for row in rows(edges_df.drop("date"))}


@pytest.mark.parametrize(
    "network, expected",
    [
        (
            cooccurrence.torrent_network,
            {("h1", "h2"): 2, ("h1", "h3"): 1, ("h1", "h4"): 1, ("h3", "h4"): 1},
        ),
        (
            cooccurrence.country_network,
            {("CH", "DE"): 2, ("CH", "US"): 1, ("DE", "US"): 1},
        ),
        (cooccurrence.as_network, {("10", "9"): 2, ("11", "9"): 1, ("10", "11"): 1}),
        (cooccurrence.as_links, {(9, 10): 2, (9, 11): 1, (10, 11): 1}),
        (
            cooccurrence.country_overlap_histogram,
            {
                ("CH", "DE", 1): 1,
                ("CH", "DE", 2): 1,
                ("CH", "US", 1): 1,
                ("DE", "US", 1): 1,
            },
        ),
        (
            cooccurrence.weighted_country_network,
            {("CH", "DE"): 3, ("CH", "US"): 1, ("DE", "US"): 1},
        ),
    ],
)
def test_daily_networks_have_expected_edge_weights(small_crawl, network, expected):
    assert rows(network(small_crawl, 2)) == sorted(
        (MAY_1, *key, weight) for key, weight in expected.items()
    )


def test_higher_cap_includes_high_activity_peer(small_crawl):
    assert weights(cooccurrence.country_network(small_crawl, 3)) == {
        ("CH", "DE"): 2,
        ("CH", "US"): 2,
        ("DE", "US"): 2,
    }
