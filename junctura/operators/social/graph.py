"""Social graph of users and typed, directed links, with single-hop queries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from junctura.functions.text import fill_unknown
from junctura.operators.edges.degrees import degree_distribution
from junctura.operators.skew import NO_SKEWED_KEYS, SkewedKeys
from junctura.sources.scratch import materialize

FOLLOWS = "FOLLOWS"
FRIENDS_WITH = "FRIENDS_WITH"

ENDPOINT_COLUMNS = ("src_id", "dst_id")

# Number of raw links initially fetched per requested preview row.
PREVIEW_OVERFETCH_FACTOR = 4


class SocialGraph:
    """A graph of users and links. A valid link has a type and a known user at both endpoints.

    ``links`` contains only valid links, which costs two joins unless they are already
    ``checked``. Queries that join to users anyway, or need only a few links, read ``raw_links``
    and validate the endpoints themselves.
    """

    def __init__(self, users: DataFrame, links: DataFrame, checked: bool = False):
        self.users = users
        self.raw_links = links.dropna(subset=["rel_type", *ENDPOINT_COLUMNS])
        self._checked = checked

    @cached_property
    def hot(self) -> SkewedKeys:
        """High-degree user IDs, used to salt joins on a user key."""
        return SkewedKeys.find(self.raw_links, *ENDPOINT_COLUMNS)

    @cached_property
    def links(self) -> DataFrame:
        return self.only_users(self.raw_links, ENDPOINT_COLUMNS, self.hot)

    def with_links_checked(self) -> SocialGraph:
        """Return the graph with its links validated and materialized for repeated reads."""
        return (
            self
            if self._checked
            else SocialGraph(self.users, materialize(self.links), True)
        )

    def only_users(
        self, df: DataFrame, endpoints: Sequence[str], hot: SkewedKeys = NO_SKEWED_KEYS
    ) -> DataFrame:
        """Filter to rows whose ``endpoints`` columns all reference known users."""
        for endpoint in () if self._checked else endpoints:
            df = hot.join(df, self.users.selectExpr(f"user_id AS {endpoint}"), endpoint)
        return df

    def of_type(self, rel_type: str) -> DataFrame:
        return self.links.filter(col("rel_type") == rel_type)

    def pairs(self, rel_type: str) -> DataFrame:
        """Return distinct (``src_id``, ``dst_id``) pairs of a link type, excluding self-loops."""
        return (
            self.of_type(rel_type)
            .filter("src_id != dst_id")
            .select(*ENDPOINT_COLUMNS)
            .distinct()
        )

    def named(self, user_name: str) -> DataFrame:
        """Return the ``start_id`` of each exact name match, materialized so the size is known."""
        matches = self.users.filter(col("user_name") == user_name)
        return materialize(matches.selectExpr("user_id AS start_id"))

    def with_names(self, df: DataFrame) -> DataFrame:
        """Add ``user_name`` by joining on ``user_id``, dropping rows with unknown IDs."""
        return df.join(self.users.select("user_id", "user_name"), "user_id")


def validate_links(users: DataFrame, raw_links: DataFrame) -> DataFrame:
    """Tag each link with an ``outcome``: ``loaded`` (with user names) or a rejection reason."""
    hot = SkewedKeys.find(raw_links, *ENDPOINT_COLUMNS)
    links = raw_links
    for prefix in ("src", "dst"):
        user_lookup = users.selectExpr(
            f"user_id AS {prefix}_id", f"struct(user_name) AS {prefix}"
        )
        links = hot.join(links, user_lookup, f"{prefix}_id", "left")
    outcome = """CASE WHEN rel_type IS NULL THEN 'no_type'
                      WHEN src IS NULL THEN 'no_source'
                      WHEN dst IS NULL THEN 'no_target'
                      ELSE 'loaded' END"""
    return links.withColumn("outcome", expr(outcome)).selectExpr(
        *raw_links.columns,
        "outcome",
        "if(outcome = 'loaded', src.user_name, NULL) AS src_name",
        "if(outcome = 'loaded', dst.user_name, NULL) AS dst_name",
    )


def expand_link_directions(links: DataFrame) -> DataFrame:
    """Emit each link in both directions as (``u_id``, ``v_id``); the original is ``outgoing``."""
    return links.selectExpr(
        "* EXCEPT (src_id, dst_id)",
        "stack(2, src_id, dst_id, true, dst_id, src_id, false) AS (u_id, v_id, outgoing)",
    )


def direct_connections(graph: SocialGraph, starts: DataFrame) -> DataFrame:
    """Return neighbours of each ``start_id`` by type and direction, with parallel link counts."""
    adjacency = expand_link_directions(graph.raw_links).selectExpr(
        "rel_id",
        "u_id AS start_id",
        "rel_type",
        "if(outgoing, 'out', 'in') AS direction",
        "v_id AS user_id",
    )
    keys = ["start_id", "rel_type", "direction", "user_id"]
    link_counts = (
        graph.hot.join(adjacency, starts, "start_id", "left_semi")
        .groupBy(*keys)
        .count()
    )
    return graph.with_names(link_counts).selectExpr(
        *keys, "user_name", "count AS link_count"
    )


def symmetric_closure(links: DataFrame) -> DataFrame:
    """Return linked pairs in both directions; ``was_stored`` is false for inferred reverses."""
    edges = expand_link_directions(links).selectExpr(
        "u_id AS src_id", "v_id AS dst_id", "outgoing"
    )
    return edges.groupBy(*ENDPOINT_COLUMNS).agg(expr("max(outgoing) AS was_stored"))


def preview(graph: SocialGraph, limit: int = 50) -> DataFrame:
    """Return the first links by ``rel_id``, in both directions, with user names and cities."""
    candidates = graph.raw_links.orderBy("rel_id").limit(
        limit * PREVIEW_OVERFETCH_FACTOR
    )
    valid_links = materialize(graph.only_users(candidates, ENDPOINT_COLUMNS))
    if valid_links.count() < limit:
        valid_links = graph.links
    matches = (
        expand_link_directions(valid_links)
        .filter("outgoing OR u_id != v_id")
        .orderBy("rel_id", "u_id")
        .limit(limit)
    )
    for prefix in ("u", "v"):
        user_lookup = graph.users.selectExpr(
            f"user_id AS {prefix}_id",
            f"user_name AS {prefix}_name",
            f"city AS {prefix}_city",
        )
        matches = matches.join(user_lookup, f"{prefix}_id")
    return matches.select(
        "rel_id",
        "u_id",
        "u_name",
        "u_city",
        "rel_type",
        "outgoing",
        "v_id",
        "v_name",
        "v_city",
    )


def degree_distribution_by_type(graph: SocialGraph) -> DataFrame:
    """Compute the in-degree distribution per ``rel_type``, counting links as stored."""
    in_degrees = (
        graph.only_users(graph.raw_links, ["src_id"], graph.hot)
        .groupBy("rel_type", "dst_id")
        .agg(expr("count(*) AS in_degree"))
    )
    return degree_distribution(graph.only_users(in_degrees, ["dst_id"]), "rel_type")


def user_cities(users: DataFrame) -> DataFrame:
    """Return each user's ``city`` or legacy ``home_location``; null if neither is set."""
    return users.selectExpr("user_id", "coalesce(city, home_location) AS city")


def city_flows(graph: SocialGraph) -> DataFrame:
    """Count links and distinct source users per link type and city pair."""
    cities = user_cities(graph.users).withColumn("city", fill_unknown("city"))
    source_counts = (
        graph.hot.join(graph.raw_links, cities.toDF("dst_id", "dst_city"), "dst_id")
        .groupBy("src_id", "rel_type", "dst_city")
        .count()
    )
    return (
        graph.hot.join(source_counts, cities.toDF("src_id", "src_city"), "src_id")
        .groupBy("rel_type", "src_city", "dst_city")
        .agg(expr("sum(count) AS link_count"), expr("count(*) AS source_users"))
    )
