"""Derive daily swarm memberships from raw peer sightings.

Monitors join thousands of swarms and would add spurious edges throughout the networks. The *cap* filters them out:
a peer is eligible on a date only if the activity feed reports it sharing 1 to ``cap`` torrents. A cap of None
disables the filter and skips reading the feed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swarmlens.functions.dates import DAY_FIELDS, with_date_column, is_valid_date
from swarmlens.functions.known import is_known
from swarmlens.operators.joins import attach, prevent_broadcast
from swarmlens.sources.crawl import Crawl

DEFAULT_CAP = 10
PEER_DAY = ["peeruid", "date"]

Cap = int | None


def check_cap(cap: int) -> None:
    """Raise ``ValueError`` unless ``cap`` is a positive integer."""
    if isinstance(cap, bool) or not isinstance(cap, int) or cap < 1:
        raise ValueError(f"the cap must be a positive integer, not {cap!r}")


def within_cap(cap: int, count: str = "shared") -> Column:
    """Check whether a peer's daily torrent count is between 1 and ``cap``, inclusive."""
    check_cap(cap)
    return F.col(count).between(1, cap)


def has_ids() -> Column:
    """Check whether both ``infohash`` and ``peeruid`` are non-null."""
    return F.expr("infohash IS NOT NULL AND peeruid IS NOT NULL")


def filter_valid_sightings(sightings: DataFrame, *required_cols: str) -> DataFrame:
    """Return sightings with both IDs, a valid ``date`` and a known value in each of ``required_cols``."""
    valid_rows = sightings.filter(has_ids())
    for column in required_cols:
        valid_rows = valid_rows.filter(is_known(column))
    return with_date_column(valid_rows)


def get_eligible_sightings(crawl: Crawl, cap: int = DEFAULT_CAP) -> DataFrame:
    """Return the sightings of peers within the cap, preserving the schema and any duplicates."""
    join_keys = ["peeruid", *DAY_FIELDS]
    eligible_peers = crawl.activity.filter(within_cap(cap)).select(*join_keys)
    valid_rows = crawl.sightings.filter(has_ids() & is_valid_date())
    return attach(
        valid_rows, prevent_broadcast(eligible_peers), join_keys, "left_semi"
    ).select(*valid_rows.columns)


def admissions(crawl: Crawl, cap: int) -> DataFrame:
    """Return ``peeruid, date`` for activity rows within the cap.

    The few duplicates are kept because they do not affect semi-joins.
    """
    return with_date_column(crawl.activity.filter(within_cap(cap))).select(*PEER_DAY)


def admit(rows: DataFrame, crawl: Crawl, cap: Cap) -> DataFrame:
    """Keep the rows whose ``peeruid`` is within the cap on their ``date``."""
    if cap is None:
        return rows
    return attach(
        rows, prevent_broadcast(admissions(crawl, cap)), PEER_DAY, "left_semi"
    )


def memberships(crawl: Crawl, cap: Cap, *extra_cols: str) -> DataFrame:
    """Return distinct ``peeruid, date, infohash`` and ``extra_cols`` for peers within the cap.

    ``extra_cols`` may include ``asnumber``, ``country`` and ``hour``. Sightings with an unknown value in a requested
    column are dropped. Rows are deduplicated before the join with the activity feed to avoid shuffling duplicates.
    """
    deduplicated = (
        filter_valid_sightings(crawl.sightings, *extra_cols)
        .select(*PEER_DAY, "infohash", *extra_cols)
        .distinct()
    )
    return admit(deduplicated, crawl, cap)


def get_audiences(crawl: Crawl, cap: Cap, *extra_cols: str) -> DataFrame:
    """Return distinct ``peeruid, infohash`` and ``extra_cols`` across all dates."""
    return memberships(crawl, cap, *extra_cols).drop("date").distinct()


def compute_peer_activity(crawl: Crawl) -> DataFrame:
    """Count the distinct torrents sighted per peer and date, returning ``peeruid, date, shared``."""
    return memberships(crawl, None).groupBy(*PEER_DAY).agg(F.count("*").alias("shared"))
