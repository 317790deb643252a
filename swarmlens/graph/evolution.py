"""Week-over-week community evolution in the torrent network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.graph.communities import louvain
from swarmlens.graph.messaging import aggregate_messages
from swarmlens.networks.cooccurrence import torrent_network
from swarmlens.operators.joins import attach
from swarmlens.plans.sightings import DEFAULT_CAP, Cap
from swarmlens.plans.torrent_numbers import TorrentIndexer
from swarmlens.sources.crawl import Crawl
from swarmlens.workspace import materialize

_EVENT_TYPE_SQL = """CASE
    WHEN community IS NULL THEN 'death'
    WHEN previous_community IS NULL THEN if(has_week_before, 'birth', 'initial')
    WHEN predecessors > 1 AND successors > 1 THEN 'regroup'
    WHEN predecessors > 1 THEN 'merge'
    WHEN successors > 1 THEN 'split'
    ELSE 'continue'
END"""


def detect_weekly_communities(crawl: Crawl, cap: Cap = DEFAULT_CAP) -> DataFrame:
    """Return ``week, node, community, members`` for each weekly torrent network. ``week`` is the Monday's date."""
    indexer = TorrentIndexer(crawl)
    daily_edges = torrent_network(indexer.crawl, cap).withColumn(
        "week", F.trunc("date", "week")
    )
    memberships = louvain(
        aggregate_messages(daily_edges, "week", "src", "dst", weight="sum(weight)"),
        ["week"],
    )
    return indexer.decode(memberships, "node", "community")


def classify_transitions(
    communities: DataFrame, min_shared: int = 2, min_overlap_ratio: float = 0.3
) -> DataFrame:
    """Match each week's communities to the previous week's and classify each transition as an ``event``.

    Two communities match if they share at least ``min_shared`` nodes and ``min_overlap_ratio`` of the smaller one.
    Each match produces one row: ``continue`` for one-to-one, ``merge`` if the current community has several
    predecessors, ``split`` if the previous one has several successors, and ``regroup`` if both apply. An unmatched
    current community is a ``birth``, or ``initial`` if the previous week wasn't crawled. An unmatched previous
    community is a ``death``, provided that the following week was crawled.
    """
    current = materialize(communities)
    previous = current.selectExpr(
        "date_add(week, 7) AS week",
        "node",
        "community AS previous_community",
        "members AS previous_members",
    )
    current_keys = ["week", "community", "members"]
    previous_keys = ["week", "previous_community", "previous_members"]
    overlaps = aggregate_messages(
        current.join(previous, ["week", "node"]),
        *current_keys,
        *previous_keys[1:],
        shared="count(*)",
    )
    threshold = F.greatest(
        F.lit(min_shared), min_overlap_ratio * F.least("members", "previous_members")
    )
    matches = materialize(overlaps.filter(F.col("shared") >= threshold))

    weeks = current.select("week").distinct()
    weeks = weeks.join(
        weeks.selectExpr("date_add(week, 7) AS week", "true AS has_week_before"),
        "week",
        "left",
    )
    matched = attach(
        matches,
        aggregate_messages(matches, *current_keys, predecessors="count(*)"),
        current_keys,
    )
    matched = attach(
        matched,
        aggregate_messages(matches, *previous_keys, successors="count(*)"),
        previous_keys,
    )
    births = (
        current.select(*current_keys)
        .distinct()
        .join(matches, current_keys, "left_anti")
    )
    deaths = (
        previous.select(*previous_keys)
        .distinct()
        .join(matches, previous_keys, "left_anti")
    )
    events = matched.unionByName(births, allowMissingColumns=True).unionByName(
        deaths, allowMissingColumns=True
    )
    return attach(events, weeks, ["week"]).selectExpr(
        "week",
        f"{_EVENT_TYPE_SQL} AS event",
        *previous_keys[1:],
        *current_keys[1:],
        "coalesce(shared, 0) AS shared",
    )
