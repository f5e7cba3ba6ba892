"""Test that hub optimizations for path counting do not change query results."""

from __future__ import annotations
from random import Random

import pytest
from junctura.operators.social import reach, suggestions
from junctura.operators.social.graph import FOLLOWS, SocialGraph
from junctura.plans import social_network as queries
from junctura.sources.tables import read_table
from tests.build import write_tables
from tests.compare import assert_matches_sql, rows_moved, collect_sorted_rows


def read_graph(spark, data_dir: str) -> SocialGraph:
    tables = (
        read_table(spark, data_dir, name) for name in ("social_users", "social_links")
    )
    return SocialGraph(*tables).with_links_checked()


@pytest.mark.parametrize(("hubs", "size"), [(1, 100_000), (40, 4000)])
def test_hub_followers_are_not_cross_joined_with_followees(spark, hubs, size):
    """Mutual follows between all regular users and hubs yield 10^10 and 6 * 10^8 two-hop paths."""
    users_df = spark.range(1 - hubs, size + 1).selectExpr("id AS user_id")
    links_df = spark.range(1, size + 1).selectExpr(
        "id", f"explode(sequence({1 - hubs}L, 0)) AS hub"
    )
    links_df = links_df.selectExpr(
        "stack(2, id, hub, hub, id) AS (src_id, dst_id)", "'FOLLOWS' rel_type"
    )
    graph = SocialGraph(users_df, links_df, checked=True)
    reach_counts_df = (
        reach.reach_by_distance(graph).groupBy(*reach.REACH_COLUMNS.values()).count()
    )
    assert collect_sorted_rows(reach_counts_df) == [
        (hubs, size - 1, 0, size),
        (size, hubs - 1, 0, hubs),
    ]
    suggestions_df = suggestions.suggest_connections(graph, limit=2).filter(
        "user_id > 0"
    )
    suggestion_counts = collect_sorted_rows(
        suggestions_df.groupBy("suggested_id", "via_users").count()
    )
    assert suggestion_counts == [(1, hubs, size - 1), (2, hubs, size - 1), (3, hubs, 2)]


def test_many_medium_hubs_do_not_shuffle_one_row_per_path(spark, tmp_path):
    """Nearly every user follows a different set of hubs, so no work can be shared across users."""
    rng, user_ids = Random(4), range(1500)
    edges = [(hub, user) for hub in range(-60, 0) for user in rng.sample(user_ids, 250)]
    edges += [
        (user, hub) for hub in range(-60, 0) for user in rng.sample(user_ids, 250)
    ]
    edges += [tuple(rng.sample(user_ids, 2)) for _ in range(300)]
    tables = {
        "social_users": [(user, *[None] * 6) for user in range(-60, 1500)],
        "social_links": [(n, *edge, FOLLOWS) for n, edge in enumerate(edges)],
    }
    data_dir = write_tables(tmp_path, tables)
    path_count = 60 * 250 * 250
    for query, sql in [
        (queries.follow_suggestions, queries.FOLLOW_SUGGESTIONS_SQL),
        (queries.indirect_reach_per_user, queries.INDIRECT_REACH_PER_USER_SQL),
    ]:
        with rows_moved(spark) as rows_per_stage:
            assert_matches_sql(query(spark, data_dir), sql, data_dir)
        assert max(rows_per_stage) < path_count / 8
