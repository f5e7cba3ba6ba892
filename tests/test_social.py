from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from junctura.operators.social import groups, paths
from junctura.operators.social.graph import FOLLOWS, FRIENDS_WITH, SocialGraph, preview
from junctura.plans import social_network as queries
from junctura.sources.tables import read_table
from tests.build import make_df
from tests.compare import collect_sorted_rows, sql_rows


def make_graph(spark, user_ids, edges, rel_type=FOLLOWS) -> SocialGraph:
    user_rows = [(user, f"u{user}", None, None, None, None, None) for user in user_ids]
    link_rows = [(n, *edge, rel_type) for n, edge in enumerate(edges)]
    return SocialGraph(
        make_df(spark, "social_users", user_rows),
        make_df(spark, "social_links", link_rows),
    )


@pytest.mark.parametrize(
    ("min_hops", "max_hops"), [(1, 1), (2, 2), (3, 3), (1, 4), (3, 5), (5, 5)]
)
def test_trail_ends_match_brute_force_enumeration(spark, min_hops, max_hops):
    rng = Random(3)
    edges = [(rng.randrange(14), rng.randrange(14)) for _ in range(20)]
    edges += [(20, 20), (21, 22), (22, 21), (23, 24), (23, 24), (24, 23)]
    user_ids, expected = range(25), set()
    trails = [(user, user, ()) for user in user_ids]
    for hops in range(1, max_hops + 1):
        trails = [
            (start, dst, (*visited_edges, edge_id))
            for start, end, visited_edges in trails
            for edge_id, (src, dst) in enumerate(edges)
            if src == end and edge_id not in visited_edges
        ]
        expected |= {(start, end) for start, end, _ in trails if hops >= min_hops}
    graph = make_graph(spark, user_ids, [*edges, (0, 99), (99, 20), (None, 1)])
    start_nodes_df = graph.users.selectExpr("user_id AS start_id")
    assert collect_sorted_rows(
        paths.trail_ends(graph, start_nodes_df, FOLLOWS, min_hops, max_hops)
    ) == sorted(expected)


def test_preview_skips_many_dangling_links(spark):
    graph = make_graph(spark, [1, 2], [(1, 99)] * 100 + [(2, 2), (2, 1)])
    matches = collect_sorted_rows(
        preview(graph, limit=2).select("rel_id", "u_id", "outgoing")
    )
    assert matches == [(100, 2, True), (101, 1, False)]


def test_approx_follow_reach_is_within_tolerance(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    followers = defaultdict(set)
    for link in sql_rows(f"{queries.WITH_LINKS} SELECT * FROM follows", data_dir):
        followers[link["dst_id"]].add(link["src_id"])
    result = collect_sorted_rows(queries.approx_follow_reach(spark, data_dir))
    within_tolerance = []
    assert len(result) == read_table(spark, data_dir, "social_users").count()
    for user, follower_count, estimate in result:
        reachable = {user}
        for _ in range(3):
            reachable |= {
                follower for node in reachable for follower in followers[node]
            }
        exact = len(reachable) - 1
        assert (
            follower_count == len(followers[user])
            and abs(estimate - exact) <= 0.3 * exact
        )
        within_tolerance.append(abs(estimate - exact) <= 0.1 * exact)
    assert sum(within_tolerance) >= 0.99 * len(within_tolerance)


def test_long_chain_forms_one_connected_component(spark):
    chain_edges = [(n + 1, n) for n in range(5, 400)]
    result_df = groups.connected_components(
        make_graph(spark, range(401), [*chain_edges, (1, 1), (3, 2)], FRIENDS_WITH)
    )
    expected = [(0, 0, 1), (1, 1, 1), (2, 2, 2), (3, 2, 2), (4, 4, 1)]
    assert collect_sorted_rows(result_df) == expected + [
        (user, 5, 396) for user in range(5, 401)
    ]


def test_ring_of_cliques_yields_one_community_per_clique(spark, as_if_large):
    clique_edges = [(a, b) for a, b in combinations(range(36), 2) if a // 6 == b // 6]
    ring_edges = [
        (clique_start, (clique_start + 7) % 36) for clique_start in range(0, 36, 6)
    ]
    graph = make_graph(
        spark, range(37), [*clique_edges, *ring_edges, (36, 36), (1, 0)], FRIENDS_WITH
    )
    memberships_df = groups.detect_communities(graph)
    assert collect_sorted_rows(memberships_df) == [
        (user, user // 6 * 6, 6) for user in range(36)
    ] + [(36, 36, 1)]
    modularity_contribution = pytest.approx(15 / 96 - (1 / 6) ** 2)
    summary = collect_sorted_rows(groups.community_summary(graph, memberships_df))
    assert summary == [
        (clique_start, 15, 2, modularity_contribution)
        for clique_start in range(0, 36, 6)
    ]


def test_detects_planted_communities_in_graph_with_hub(spark):
    rng = Random(1)
    edges = [
        (a, b)
        for a, b in combinations(range(300), 2)
        if rng.random() < (0.3 if a // 30 == b // 30 or a == 0 else 0.005)
    ]

    def compute_modularity(labels) -> float:
        community_degrees = Counter(labels[user] for edge in edges for user in edge)
        internal_edge_fraction = sum(labels[a] == labels[b] for a, b in edges) / len(
            edges
        )
        return internal_edge_fraction - sum(
            (degree / (2 * len(edges))) ** 2 for degree in community_degrees.values()
        )

    memberships = collect_sorted_rows(
        groups.detect_communities(make_graph(spark, range(300), edges, FRIENDS_WITH))
    )
    planted_modularity = compute_modularity([user // 30 for user in range(300)])
    assert (
        compute_modularity({user: community for user, community, _ in memberships})
        >= 0.95 * planted_modularity
    )


def test_link_prediction_beats_baseline_auc_on_held_out_users(spark, data_root):
    accuracy = queries.follow_link_prediction_accuracy(
        spark, f"{data_root}/sf0.1"
    ).collect()
    auc = {row.ranking: row.auc for row in accuracy}
    assert auc["model"] > max(0.7, auc["go_betweens"])
