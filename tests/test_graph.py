"""Test the graph algorithms against brute-force reference implementations."""

import datetime
import math
import random
from itertools import combinations, count

import pytest

from swarmlens.functions.sampling import uniform
from swarmlens.graph import (
    centrality,
    communities,
    connectivity,
    distances,
    file_ranking,
    queries,
    structure,
    walks,
)
from swarmlens.graph.betweenness import approximate_betweenness
from swarmlens.graph.evolution import classify_transitions
from swarmlens.graph.file_ranking import rank_edge_files
from swarmlens.graph.messaging import (
    BROADCAST_BYTES,
    STEPS_PER_CHECKPOINT,
    Graph,
    aggregate_messages,
)
from swarmlens.graph.numbering import VertexIndexer
from swarmlens.sources.edge_files import write_edge_list
from tests import brute_force
from tests.made_up import make_dataframe
from tests.support import (
    AGGRESSIVE_SKEW_JOIN_CONF,
    assert_same_table,
    executed_plans,
    get_final_plan,
    rows,
    require_sample_folder,
    select,
    get_shuffle_columns,
)

EDGES_SCHEMA = "src bigint, dst bigint, weight double"
TORRENT_NETWORK_SQL = "SELECT src, dst, count(*) FROM torrent_pairs GROUP BY ALL"


@pytest.fixture(
    scope="module", params=[BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def zoo(request, spark):
    """Build a graph of a clique with an attached path and star, a 4-cycle, and an edge between the min and max IDs."""
    rng = random.Random(3)
    pairs = [
        *combinations(range(6), 2),
        *((vertex, vertex + 1) for vertex in range(5, 16)),
        *((20, leaf) for leaf in (0, 3, *range(21, 32))),
        *((40, 41), (41, 42), (42, 43), (40, 43)),
        (-(2**63), 2**63 - 1),
    ]
    edges = [(src, dst, 10 ** rng.uniform(-4, 3)) for src, dst in pairs]
    return Graph(
        make_dataframe(spark, EDGES_SCHEMA, edges), request.param
    ), brute_force.adjacency(edges)


@pytest.fixture(scope="module")
def sample():
    folder = require_sample_folder("sf0.01")
    return folder, brute_force.adjacency(select(folder, "FROM graph_edges"))


def test_skew_join_splits_hub_edges_in_every_step(spark, configure):
    configure(AGGRESSIVE_SKEW_JOIN_CONF)
    graph = Graph(
        spark.range(1, 60_000).selectExpr(
            "0L AS src", "xxhash64(id) AS dst", "1D AS weight"
        ),
        0,
    )
    state = graph.vertices.selectExpr("id", "1L AS walks")
    for _ in range(2):
        state = aggregate_messages(graph.send(state), "id", walks="sum(walks)")
    assert get_final_plan(state.selectExpr("max(walks)")).count("skew=true") == 2


def test_pagerank_matches_reference(zoo):
    graph, adjacency = zoo
    assert dict(rows(centrality.pagerank(graph))) == pytest.approx(
        brute_force.pagerank(adjacency), rel=1e-8
    )


def test_pagerank_keeps_id_shuffles_constant_and_shuffles_edges_once_per_checkpoint(
    spark,
):
    def capture_plans(tolerance):
        graph = Graph(
            make_dataframe(
                spark,
                EDGES_SCHEMA,
                [(1, 2, 1.0), (2, 3, 4.0), (3, 4, 0.5), (2, 4, 2.0)],
            ),
            0,
        )
        with executed_plans(spark) as plans:
            centrality.pagerank(graph, tolerance=tolerance).collect()
        return plans

    loose_plans = capture_plans(1e-1)
    tight_plans = capture_plans(1e-4)
    assert len(loose_plans) < len(tight_plans)
    assert sum("id" in columns for columns in get_shuffle_columns(tight_plans)) == sum(
        "id" in columns for columns in get_shuffle_columns(loose_plans)
    )
    last_checkpoint_shuffles = get_shuffle_columns(tight_plans[-2:-1])
    assert (
        sum("numbers" in columns for columns in last_checkpoint_shuffles)
        == STEPS_PER_CHECKPOINT
        == len(last_checkpoint_shuffles) - 1
    )


def test_pagerank_splits_hub_edges_into_bounded_blocks(spark, monkeypatch):
    monkeypatch.setattr(walks, "_EDGES_PER_BLOCK", 50)
    edges = [("hub", f"leaf {leaf}", 1.0 + leaf % 7) for leaf in range(600)]
    graph = Graph(make_dataframe(spark, "src string, dst string, weight double", edges))
    block_sizes = dict(
        rows(
            aggregate_messages(
                walks._build_tiles(graph, walks._assign_block_slots(graph)),
                "block",
                entries="sum(size(slot))",
            )
        )
    )
    assert len(block_sizes) == 12 and max(block_sizes.values()) <= 100
    expected = brute_force.pagerank(brute_force.adjacency(edges))
    assert dict(rows(centrality.pagerank(graph))) == pytest.approx(expected, rel=1e-8)


def test_pagerank_is_empty_for_graph_without_edges(spark):
    ranked_df = centrality.pagerank(
        Graph(make_dataframe(spark, EDGES_SCHEMA, [(1, 2, 0.0)]))
    )
    assert (
        ranked_df.dtypes == [("id", "bigint"), ("score", "double")]
        and rows(ranked_df) == []
    )


def test_zero_weight_edges_are_ignored(spark):
    graph = Graph(
        make_dataframe(spark, EDGES_SCHEMA, [(1, 2, 0.5), (2, 3, 0.0), (4, 5, 0.0)])
    )
    assert dict(rows(centrality.pagerank(graph))) == pytest.approx({1: 0.5, 2: 0.5})


def test_pagerank_matches_reference_on_sample(spark, sample):
    folder, adjacency = sample
    assert dict(rows(queries.graph_pagerank(spark, folder))) == pytest.approx(
        brute_force.pagerank(adjacency), rel=1e-8
    )


def test_core_numbers_match_reference(zoo):
    graph, adjacency = zoo
    expected = [
        (vertex, len(adjacency[vertex]), core)
        for vertex, core in brute_force.core_numbers(adjacency).items()
    ]
    assert rows(structure.core_numbers(graph)) == sorted(expected)


def test_core_numbers_skip_converged_clique_while_peeling_long_path(spark, monkeypatch):
    pairs = [
        *combinations(range(40), 2),
        *((vertex, vertex + 1) for vertex in range(39, 50)),
    ]
    edges = [(src, dst, 1.0) for src, dst in pairs]
    message_counts = []
    original_send = Graph.send

    def send_and_count(graph, state, active):
        messages_df = original_send(graph, state, active)
        starts_checkpoint_interval = len(message_counts) % STEPS_PER_CHECKPOINT == 0
        message_counts.append(
            starts_checkpoint_interval
            and messages_df.selectExpr("count_if(NOT own)", "count_if(own)").first()
        )
        return messages_df

    monkeypatch.setattr(Graph, "send", send_and_count)
    cores_df = structure.core_numbers(Graph(make_dataframe(spark, EDGES_SCHEMA, edges)))
    assert dict(rows(cores_df.select("id", "core"))) == brute_force.core_numbers(
        brute_force.adjacency(edges)
    )
    assert message_counts[::STEPS_PER_CHECKPOINT] == [
        (2 * len(pairs), 51),
        (2, 11),
        (2, 11),
    ]


def test_rank_edge_files_ranks_days_independently_and_includes_previous_day_score(
    spark, tmp_path
):
    edges_by_day = {
        (2, 29): [(1, 2, 1.0), (2, 3, 4.0), (7, 8, 1.0)],
        (3, 1): [(1, 2, 0.5), (2, 4, 0.0)],
        (3, 3): [(1, 3, 2.0)],
    }
    for (month, day), edges in edges_by_day.items():
        write_edge_list(
            make_dataframe(spark, EDGES_SCHEMA, edges),
            tmp_path / f"max_torrents=10/year=2016/month={month}/day={day}",
        )
    ranked = {
        (row.month, row.day, row.id): row
        for row in rank_edge_files(spark, tmp_path).collect()
    }
    graphs = {
        day: brute_force.adjacency([edge for edge in edges if edge[2]])
        for day, edges in edges_by_day.items()
    }
    expected = {
        (*day, vertex): score
        for day in edges_by_day
        for vertex, score in brute_force.pagerank(graphs[day]).items()
    }
    assert {key: row.score for key, row in ranked.items()} == pytest.approx(expected)
    previous_scores = {
        key: row.previous_score
        for key, row in ranked.items()
        if row.previous_score is not None
    }
    assert previous_scores == pytest.approx(
        {(3, 1, vertex): expected[2, 29, vertex] for vertex in (1, 2)}
    )


def test_rank_edge_files_scans_once_and_matches_distributed_fallback(
    spark, tmp_path, monkeypatch
):
    edges_by_day = {
        1: [(1, 2, 1.0), (2, 1, 0.5), (2, 3, 4.0), (3, 3, 1.0), (7, 8, 1.0)],
        2: [(1, 2, 0.5), (2, 4, 3.0)],
    }
    for day, edges in edges_by_day.items():
        write_edge_list(
            make_dataframe(spark, EDGES_SCHEMA, edges),
            tmp_path / f"year=2016/month=3/day={day}",
        )
    columns = ["day", "id", "degree", "strength", "score"]
    with executed_plans(spark) as plans:
        ranked = rows(rank_edge_files(spark, tmp_path).select(columns))
    assert len(plans) == 4 and sum("Scan text" in plan for plan in plans) == 1
    monkeypatch.setattr(file_ranking, "_MAX_LINES_PER_TASK", 2)
    assert rows(rank_edge_files(spark, tmp_path).select(columns)) == [
        pytest.approx(row, rel=1e-8) for row in ranked
    ]


def test_louvain_level_iterates_until_convergence(spark, monkeypatch):
    sweep_counter = count(1)
    monkeypatch.setattr(
        communities,
        "uniform",
        lambda *key: uniform(*key) + (next(sweep_counter) <= 13) * 1.0,
    )
    edges_df = make_dataframe(
        spark,
        EDGES_SCHEMA,
        [(a, b, 1.0) for a, b in combinations(range(8), 2) if a // 4 == b // 4],
    )
    links_df = communities._build_first_level(
        VertexIndexer(edges_df, repeatable=True), ()
    )
    singletons_df = communities._vertices(links_df).selectExpr("*", "id AS community")
    assert (
        communities._optimize_modularity(links_df, singletons_df, 0.01, "0")[0]
        .select("community")
        .distinct()
        .count()
        == 2
    )


def test_louvain_sweep_shuffles_links_once_and_splits_hub_adjacency_list(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(communities, "_LINKS_PER_ROW", 4, raising=False)
    star_df = make_dataframe(
        spark, EDGES_SCHEMA, [(1, leaf, 1.0) for leaf in range(2, 12)]
    )
    links_df = communities._build_first_level(
        VertexIndexer(star_df, repeatable=True), ()
    )
    singletons_df = communities._vertices(links_df).selectExpr("*", "id AS community")
    with executed_plans(spark) as plans:
        moves = communities._best_moves(links_df, singletons_df).collect()
    assert (
        sum(
            bool({"weight", "ties", "sum"} & columns) and "id" in columns
            for columns in get_shuffle_columns(plans)
        )
        == 1
    )
    assert links_df.filter("id = 1").count() == 3
    assert [(move.best, move.gain) for move in moves if move.id > 1] == [
        (1, pytest.approx(0.05))
    ] * 10


def test_closeness_propagates_updated_sketch_when_estimate_is_unchanged(spark):
    num_vertices, precision = 40, 4
    graph = Graph(
        make_dataframe(
            spark,
            EDGES_SCHEMA,
            [
                (vertex, vertex + step, 1.0)
                for step in (1, 5)
                for vertex in range(num_vertices - step)
            ],
        )
    )
    actual = distances.approximate_closeness(graph, precision).toArrow()
    graph.send = lambda state, active: Graph.send(graph, state)
    assert_same_table(
        actual, distances.approximate_closeness(graph, precision).toArrow()
    )


def test_core_numbers_match_reference_on_sample(spark, sample):
    folder, adjacency = sample
    assert dict(
        rows(queries.graph_core_numbers(spark, folder).select("id", "core"))
    ) == brute_force.core_numbers(adjacency)


def test_shortest_paths_from_top_hubs_match_reference(zoo):
    graph, adjacency = zoo
    actual = distances.shortest_paths(graph, distances.get_top_hubs(graph, 3)).collect()
    assert {row.source for row in actual} == {20, 0, 3}
    for hub in (20, 0, 3):
        hub_paths = [row for row in actual if row.source == hub]
        assert {row.id: row.hops for row in hub_paths} == brute_force.hops_from(
            adjacency, hub
        )
        assert {row.id: row.distance for row in hub_paths} == pytest.approx(
            brute_force.distances_from(adjacency, hub)
        )


def test_shortest_paths_match_reference_on_sample(spark, sample):
    folder, adjacency = sample
    hubs = sorted(adjacency, key=lambda vertex: (-len(adjacency[vertex]), vertex))[:3]
    actual = queries.graph_shortest_paths(spark, folder).collect()
    for column, reference_fn in (
        ("hops", brute_force.hops_from),
        ("distance", brute_force.distances_from),
    ):
        expected = {
            (hub, vertex): value
            for hub in hubs
            for vertex, value in reference_fn(adjacency, hub).items()
        }
        assert {(row.hub, row.id): row[column] for row in actual} == pytest.approx(
            expected
        )


def test_approximate_closeness_is_within_tolerance(spark, sample):
    folder, adjacency = sample
    estimates = queries.approx_closeness(spark, folder).collect()
    assert sorted(row.id for row in estimates) == sorted(adjacency)
    for vertex, *estimate in estimates:
        hops = brute_force.hops_from(adjacency, vertex).values()
        exact = [
            sum(h <= 2 for h in hops),
            sum(h <= 4 for h in hops),
            sum(1 / h for h in hops if h),
        ]
        assert estimate == pytest.approx(exact, rel=0.2)


def test_betweenness_is_exact_for_small_graph(zoo):
    graph, adjacency = zoo
    assert dict(rows(approximate_betweenness(graph))) == pytest.approx(
        brute_force.betweenness(adjacency)
    )


def test_betweenness_on_broadcast_graph_avoids_per_hop_queries(spark):
    edges = [(vertex, vertex + step, 1.0) for step in (1, 2) for vertex in range(120)]
    with executed_plans(spark) as plans:
        estimates = dict(
            rows(
                approximate_betweenness(
                    Graph(make_dataframe(spark, EDGES_SCHEMA, edges))
                )
            )
        )
    assert estimates == pytest.approx(
        brute_force.betweenness(brute_force.adjacency(edges))
    )
    assert len(plans) < 15


def test_sampled_betweenness_is_within_tolerance(spark, sample):
    folder, adjacency = sample
    exact = brute_force.betweenness(adjacency)
    estimates = dict(rows(queries.approx_betweenness(spark, folder)))
    assert estimates == pytest.approx(exact, abs=0.05)
    assert sum(estimates.values()) == pytest.approx(sum(exact.values()), rel=0.1)
    assert all(estimates[vertex] == 0 for vertex in exact if exact[vertex] == 0)


def test_betweenness_samples_more_sources_when_variance_is_high(spark):
    edges = [(hub, hub + leaf, 1.0) for hub in (0, 1000) for leaf in range(1, 200)]
    estimates = dict(
        rows(
            approximate_betweenness(
                Graph(make_dataframe(spark, EDGES_SCHEMA, edges)),
                max_error=0.01,
                min_sources=20,
            )
        )
    )
    assert estimates == pytest.approx(
        brute_force.betweenness(brute_force.adjacency(edges)), abs=0.01
    )


def test_connected_components_converge_on_long_paths(spark):
    shuffled_ids = random.Random(5).sample(range(1000, 1200), 200)
    edges = [
        (a, b, 1.0)
        for path in (range(500), shuffled_ids)
        for a, b in zip(path, path[1:])
    ]
    components_df = connectivity.connected_components(
        make_dataframe(spark, EDGES_SCHEMA, edges)
    )
    assert rows(components_df) == brute_force.components(brute_force.adjacency(edges))


def test_connected_components_match_reference_on_sample(spark, sample):
    folder, adjacency = sample
    assert rows(queries.graph_components(spark, folder)) == brute_force.components(
        adjacency
    )


def test_daily_components_match_reference_on_edge_case_crawl(spark, odd_folder):
    links = select(
        odd_folder, "SELECT DISTINCT year, month, day, src, dst FROM torrent_pairs"
    )
    adjacency = brute_force.adjacency(
        ((*day, src), (*day, dst), 1) for *day, src, dst in links
    )
    expected = [
        (*vertex, min_vertex[-1], size)
        for vertex, min_vertex, size in brute_force.components(adjacency)
    ]
    assert rows(queries.torrent_components_daily(spark, odd_folder)) == expected


@pytest.mark.parametrize("crawl", ["sample", "odd"])
def test_spanning_forest_breaks_ties_like_kruskal(spark, odd_folder, crawl):
    folder = odd_folder if crawl == "odd" else require_sample_folder("sf0.01")
    expected = brute_force.spanning_forest(select(folder, TORRENT_NETWORK_SQL))
    assert rows(queries.torrent_spanning_forest(spark, folder)) == expected


def test_community_modularity_is_comparable_to_sequential_louvain(spark):
    folder = require_sample_folder("sf0.01")
    edges = select(folder, TORRENT_NETWORK_SQL)
    actual = queries.torrent_communities(spark, folder).collect()
    community_by_torrent = {row.infohash: row.community for row in actual}
    assert (
        brute_force.modularity(edges, community_by_torrent)
        > brute_force.modularity(edges, brute_force.louvain(edges)) - 0.03
    )

    component_by_torrent = {
        vertex: min_vertex
        for vertex, min_vertex, _ in brute_force.components(
            brute_force.adjacency(edges)
        )
    }
    assert len(actual) == len(component_by_torrent)
    for row in actual:
        members = [
            torrent
            for torrent in community_by_torrent
            if community_by_torrent[torrent] == row.community
        ]
        assert (row.community, row.members) == (min(members), len(members))
        assert component_by_torrent[row.infohash] == component_by_torrent[row.community]


def test_louvain_clusters_each_group_independently_of_weight_scale(spark):
    two_cliques = [*combinations(range(5), 2), *combinations(range(5, 10), 2), (4, 5)]
    edges = [
        (week, src, dst, weight)
        for week, weight in ((1, 1.0), (2, 1000.0))
        for src, dst in two_cliques
    ]
    communities_df = communities.louvain(
        make_dataframe(spark, f"week int, {EDGES_SCHEMA}", edges), ["week"]
    )
    assert rows(communities_df) == [
        (week, node, node // 5 * 5, 5) for week in (1, 2) for node in range(10)
    ]


def test_louvain_tolerance_controls_sweep_count_and_must_be_positive(
    spark, monkeypatch
):
    ring_df = make_dataframe(
        spark, EDGES_SCHEMA, [(node, (node + 1) % 12, 1.0) for node in range(12)]
    )
    calls = []
    original_best_moves = communities._best_moves
    monkeypatch.setattr(
        communities,
        "_best_moves",
        lambda *args: calls.append(args) or original_best_moves(*args),
    )
    communities.louvain(ring_df, tolerance=5)
    assert len(calls) == 2
    with pytest.raises(ValueError, match="positive"):
        communities.louvain(ring_df, tolerance=0)


def test_sparsification_is_unbiased_and_deterministic(spark, sample):
    folder, _ = sample
    weights = {
        (src, dst): weight for src, dst, weight in select(folder, "FROM graph_edges")
    }
    probabilities = {
        edge: min(1, w * len(weights) / (5 * sum(weights.values())))
        for edge, w in weights.items()
    }
    sampled_rows = rows(queries.graph_sparsify(spark, folder))
    sampled_edges = [row[:2] for row in sampled_rows]

    for src, dst, *values in sampled_rows:
        assert values == pytest.approx(
            [
                weights[src, dst],
                probabilities[src, dst],
                weights[src, dst] / probabilities[src, dst],
            ]
        )
    assert {edge for edge in probabilities if probabilities[edge] == 1} <= set(
        sampled_edges
    )
    assert abs(len(sampled_rows) - sum(probabilities.values())) < 4 * math.sqrt(
        sum(p * (1 - p) for p in probabilities.values())
    )
    total_weight_stddev = math.sqrt(
        sum(weights[edge] ** 2 * (1 / p - 1) for edge, p in probabilities.items())
    )
    assert (
        abs(sum(row[-1] for row in sampled_rows) - sum(weights.values()))
        < 4 * total_weight_stddev
    )
    assert (
        rows(queries.graph_sparsify(spark, folder).select("src", "dst"))
        == sampled_edges
    )


def test_community_evolution_covers_all_weekly_communities_on_edge_case_crawl(
    spark, odd_folder
):
    events_df = queries.community_evolution(spark, odd_folder)
    weekly_members_df = (
        events_df.select("week", "community", "members")
        .dropna()
        .distinct()
        .groupBy("week")
        .sum("members")
    )
    endpoints_sql = "SELECT date_trunc('week', date)::DATE AS week, unnest([src, dst]) AS node FROM torrent_pairs"
    assert rows(weekly_members_df) == sorted(
        select(
            odd_folder,
            f"SELECT week, count(DISTINCT node) FROM ({endpoints_sql}) GROUP BY week",
        )
    )


def test_classify_transitions_labels_each_event_type(spark):
    first_week, second_week, week_after_gap = (
        datetime.date(2016, 2, day) for day in (1, 8, 22)
    )
    communities_by_week = {
        first_week: ["abc", "def", "ghi", "jklm", "no"],
        second_week: ["abc", "defghi", "jk", "lm", "xy"],
        week_after_gap: ["abc"],
    }
    members = [
        (week, node, group[0], len(group))
        for week in communities_by_week
        for group in communities_by_week[week]
        for node in group
    ]
    events_df = classify_transitions(
        make_dataframe(
            spark, "week date, node string, community string, members bigint", members
        )
    )
    assert rows(
        events_df.filter(events_df.week > first_week).drop(
            "previous_members", "members"
        )
    ) == [
        (second_week, "birth", None, "x", 0),
        (second_week, "continue", "a", "a", 3),
        (second_week, "death", "n", None, 0),
        (second_week, "merge", "d", "d", 3),
        (second_week, "merge", "g", "d", 3),
        (second_week, "split", "j", "j", 2),
        (second_week, "split", "j", "l", 2),
        (week_after_gap, "initial", None, "a", 0),
    ]
