"""Queries over ``social_users`` and ``social_links``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from junctura.jobs.social_graph import load_graph
from junctura.operators.social import (
    graph,
    groups,
    link_prediction,
    paths,
    reach,
    suggestions,
)
from junctura.operators.social.graph import FOLLOWS, FRIENDS_WITH, SocialGraph
from junctura.sources.scratch import scratch_path
from junctura.sources.tables import read_table, table_path

# Name of the default start user for path queries.
START_NAME = "Orvane Teskil"

WITH_LINKS = f"""
WITH RECURSIVE links AS (
    SELECT * FROM social_links
    WHERE rel_type IS NOT NULL AND src_id IN (SELECT user_id FROM social_users)
      AND dst_id IN (SELECT user_id FROM social_users)
), starts AS (
    SELECT user_id AS start_id FROM social_users WHERE user_name = '{START_NAME}'
), follows AS (
    SELECT DISTINCT src_id, dst_id FROM links WHERE rel_type = 'FOLLOWS' AND src_id <> dst_id
), sides AS (
    SELECT rel_id, rel_type, src_id AS u_id, dst_id AS v_id, true AS outgoing FROM links
    UNION ALL SELECT rel_id, rel_type, dst_id, src_id, false FROM links
), trails AS (
    SELECT start_id, start_id AS user_id, []::BIGINT[] AS used FROM starts
    UNION ALL
    SELECT start_id, dst_id, list_append(used, rel_id) FROM trails JOIN links ON src_id = user_id
    WHERE rel_type = 'FOLLOWS' AND len(used) < 3 AND NOT list_contains(used, rel_id)
)"""


def _read_graph(spark: SparkSession, data_dir: str) -> SocialGraph:
    users = read_table(spark, data_dir, "social_users")
    return SocialGraph(users, read_table(spark, data_dir, "social_links"))


def social_graph_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the users and links as a graph, and return the load outcome of every link."""
    users = table_path(data_dir, "social_users")
    links = table_path(data_dir, "social_links")
    return load_graph(spark, users, links, scratch_path(spark, "graph"))


SOCIAL_GRAPH_LOAD_JOB_SQL = """
SELECT l.*,
       CASE WHEN rel_type IS NULL THEN 'no_type' WHEN s.user_id IS NULL THEN 'no_source'
            WHEN d.user_id IS NULL THEN 'no_target' ELSE 'loaded' END AS outcome,
       CASE WHEN outcome = 'loaded' THEN s.user_name END AS src_name,
       CASE WHEN outcome = 'loaded' THEN d.user_name END AS dst_name
FROM social_links l LEFT JOIN social_users s ON s.user_id = src_id
LEFT JOIN social_users d ON d.user_id = dst_id"""


def follow_paths_two_to_three(
    spark: SparkSession,
    data_dir: str,
    start_name: str = START_NAME,
    rel_type: str = FOLLOWS,
    min_hops: int = 2,
    max_hops: int = 3,
) -> DataFrame:
    """Count the distinct endpoints of paths from the start user, grouped by user name."""
    network = _read_graph(spark, data_dir)
    endpoints = paths.trail_ends(
        network, network.named(start_name), rel_type, min_hops, max_hops
    )
    reachable_users = network.with_names(endpoints.select("user_id").distinct())
    return reachable_users.groupBy("user_name").agg(count("*").alias("users"))


FOLLOW_PATHS_TWO_TO_THREE_SQL = f"""{WITH_LINKS}
SELECT user_name, count(DISTINCT user_id) AS users
FROM trails JOIN social_users USING (user_id) WHERE len(used) >= 2 GROUP BY ALL"""


def direct_connections(
    spark: SparkSession, data_dir: str, start_name: str = START_NAME
) -> DataFrame:
    """List the start user's direct connections by relationship type and direction."""
    network = _read_graph(spark, data_dir)
    return graph.direct_connections(network, network.named(start_name))


DIRECT_CONNECTIONS_SQL = f"""{WITH_LINKS}
SELECT start_id, rel_type, CASE WHEN outgoing THEN 'out' ELSE 'in' END AS direction, user_id,
       user_name, count(*) AS link_count
FROM starts JOIN sides ON u_id = start_id JOIN social_users ON user_id = v_id GROUP BY ALL"""


def indirect_only_connections(
    spark: SparkSession, data_dir: str, start_name: str = START_NAME, max_hops: int = 3
) -> DataFrame:
    """List users within ``max_hops`` FOLLOWS hops of the start user, excluding direct follows."""
    network = _read_graph(spark, data_dir)
    return paths.indirect_connections(
        network, network.named(start_name), max_hops=max_hops
    )


INDIRECT_ONLY_CONNECTIONS_SQL = f"""{WITH_LINKS}
SELECT start_id, user_id, user_name, min(len(used))::INT AS hops
FROM trails JOIN social_users USING (user_id) GROUP BY ALL HAVING hops >= 2"""


def follow_trail_counts(
    spark: SparkSession, data_dir: str, start_name: str = START_NAME
) -> DataFrame:
    """Count paths from the start user by length; longer paths can also reach direct connections."""
    network = _read_graph(spark, data_dir)
    return paths.trail_counts(network, network.named(start_name))


FOLLOW_TRAIL_COUNTS_SQL = f"""{WITH_LINKS}
SELECT start_id, user_id, count(*) FILTER (len(used) = 1) AS paths_1,
       count(*) FILTER (len(used) = 2) AS paths_2, count(*) FILTER (len(used) = 3) AS paths_3
FROM trails WHERE len(used) > 0 GROUP BY ALL"""


def follow_hop_distances(
    spark: SparkSession, data_dir: str, start_name: str = START_NAME
) -> DataFrame:
    """Compute the shortest FOLLOWS path length from the start user to every reachable user."""
    network = _read_graph(spark, data_dir)
    return paths.hop_distances(network, network.named(start_name))


FOLLOW_HOP_DISTANCES_SQL = f"""{WITH_LINKS}, reached(start_id, user_id, hops)
USING KEY (start_id, user_id) AS (
    SELECT start_id, start_id, 0 FROM starts
    UNION ALL
    SELECT DISTINCT r.start_id, dst_id, r.hops + 1
    FROM reached r JOIN follows ON src_id = r.user_id
    ANTI JOIN recurring.reached seen ON seen.start_id = r.start_id AND seen.user_id = dst_id
)
SELECT * FROM reached"""


def friendship_symmetric_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every friendship in both directions, whether it was stored in one or both."""
    return graph.symmetric_closure(_read_graph(spark, data_dir).of_type(FRIENDS_WITH))


FRIENDSHIP_SYMMETRIC_CLOSURE_SQL = f"""{WITH_LINKS}
SELECT u_id AS src_id, v_id AS dst_id, bool_or(outgoing) AS was_stored
FROM sides WHERE rel_type = 'FRIENDS_WITH' GROUP BY ALL"""


def graph_preview(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Preview up to ``limit`` user-relationship-user matches, ignoring direction."""
    return graph.preview(_read_graph(spark, data_dir), limit)


GRAPH_PREVIEW_SQL = f"""{WITH_LINKS}
SELECT rel_id, u_id, u.user_name AS u_name, u.city AS u_city, rel_type, outgoing, v_id,
       v.user_name AS v_name, v.city AS v_city
FROM sides JOIN social_users u ON u.user_id = u_id JOIN social_users v ON v.user_id = v_id
WHERE outgoing OR u_id <> v_id ORDER BY rel_id, u_id LIMIT 50"""


def relationship_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree distribution of the social graph for each relationship type."""
    return graph.degree_distribution_by_type(_read_graph(spark, data_dir))


RELATIONSHIP_DEGREE_DISTRIBUTION_SQL = f"""{WITH_LINKS}
SELECT rel_type, degree, count(*) AS node_count
FROM (SELECT rel_type, dst_id, count(*) AS degree FROM links GROUP BY ALL) GROUP BY ALL"""


def indirect_reach_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users exactly one, two and three FOLLOWS hops away from each user."""
    return reach.reach_by_distance(_read_graph(spark, data_dir))


INDIRECT_REACH_PER_USER_SQL = f"""{WITH_LINKS}, walks AS (
    SELECT user_id, user_id AS other_id, 0 AS steps FROM social_users
    UNION
    SELECT user_id, dst_id, steps + 1 FROM walks JOIN follows ON src_id = other_id WHERE steps < 3
)
SELECT user_id, count(*) FILTER (hops = 1) AS direct_users,
       count(*) FILTER (hops = 2) AS two_hop_users, count(*) FILTER (hops = 3) AS three_hop_users
FROM (SELECT user_id, other_id, min(steps) AS hops FROM walks GROUP BY ALL) GROUP BY ALL"""


def follow_suggestions(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Suggest users to follow, ranked by how many of each user's followees follow them."""
    return suggestions.suggest_connections(_read_graph(spark, data_dir), limit)


FOLLOW_SUGGESTIONS_SQL = f"""{WITH_LINKS}
SELECT src_id AS user_id,
       row_number() OVER (PARTITION BY src_id ORDER BY via_users DESC, dst_id)::INT AS place,
       dst_id AS suggested_id, via_users
FROM (SELECT a.src_id, b.dst_id, count(*) AS via_users
      FROM follows a JOIN follows b ON b.src_id = a.dst_id AND b.dst_id <> a.src_id GROUP BY ALL)
     ANTI JOIN follows USING (src_id, dst_id)
QUALIFY place <= 5"""


def city_relationship_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count relationships by type, source city and destination city."""
    return graph.city_flows(_read_graph(spark, data_dir))


CITY_RELATIONSHIP_FLOWS_SQL = f"""{WITH_LINKS}
SELECT rel_type, coalesce(s.city, s.home_location, 'UNKNOWN') AS src_city,
       coalesce(d.city, d.home_location, 'UNKNOWN') AS dst_city, count(*) AS link_count,
       count(DISTINCT src_id) AS source_users
FROM links JOIN social_users s ON s.user_id = src_id JOIN social_users d ON d.user_id = dst_id
GROUP BY ALL"""


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the friendship graph."""
    return groups.connected_components(_read_graph(spark, data_dir))


FRIEND_COMPONENTS_SQL = f"""{WITH_LINKS}, labels(user_id, component_id) USING KEY (user_id) AS (
    SELECT user_id, user_id FROM social_users
    UNION ALL
    SELECT v_id, min(changed.component_id)
    FROM labels changed JOIN sides ON u_id = changed.user_id AND rel_type = 'FRIENDS_WITH'
    JOIN recurring.labels known ON known.user_id = v_id
    WHERE changed.component_id < known.component_id
    GROUP BY v_id
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels"""


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the friendship graph, including within its giant component."""
    return groups.detect_communities(_read_graph(spark, data_dir))


def friend_community_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the cohesion of each community; the last column sums to the modularity."""
    network = _read_graph(spark, data_dir)
    return groups.community_summary(network, groups.detect_communities(network))


def approx_follow_reach(
    spark: SparkSession, data_dir: str, max_hops: int = 3
) -> DataFrame:
    """Estimate each user's audience: the users who reach them within ``max_hops`` FOLLOWS hops."""
    return reach.estimate_audience(_read_graph(spark, data_dir), max_hops=max_hops)


def follow_link_prediction(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Train a link prediction model and return each user's top indirect connections to follow."""
    network = _read_graph(spark, data_dir).with_links_checked()
    return link_prediction.predict(network, link_prediction.train(network), limit)


def follow_link_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate link prediction on held-out users against a common-neighbours baseline."""
    return link_prediction.evaluate(_read_graph(spark, data_dir).with_links_checked())
