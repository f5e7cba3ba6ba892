"""Follow recommendations based on second-degree connections.

A user's *candidates* are the other users reachable in two hops but not in one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, expr, lit, row_number

from junctura.operators.ordering import top_per_group
from junctura.operators.skew import join_lookup
from junctura.operators.social.graph import FOLLOWS, SocialGraph
from junctura.operators.social.hubs import PAIR_KEYS, FollowGraph, HubSets
from junctura.sources.scratch import materialize

_INTERMEDIARY_COUNT_EXPR = "count(hub_id) AS via_users"


def suggest_connections(
    graph: SocialGraph, limit: int = 5, rel_type: str = FOLLOWS
) -> DataFrame:
    """Return each user's top candidates by intermediary count. Ties go to the smaller id."""
    follows = FollowGraph.of(graph.pairs(rel_type), graph.hot)
    order_by = [desc("via_users"), "other_id"]
    if follows.hubs is None:
        candidates = build_candidate_pairs(follows)
    else:
        hub_candidates = HubCandidates.of(follows)
        candidates = hub_candidates.add_go_betweens(
            build_candidate_pairs(follows, hub_candidates.shortlist(order_by, limit))
        )
    top_candidates = top_per_group(
        candidates.filter("open"), ["user_id"], order_by, limit
    )
    return top_candidates.selectExpr(
        "user_id", "place", "other_id AS suggested_id", "via_users"
    )


def build_candidate_pairs(follows: FollowGraph, *extra_pairs: DataFrame) -> DataFrame:
    """Combine direct pairs, two-hop pairs with a non-hub intermediary, and ``extra_pairs``.

    ``via_users`` counts the non-hub intermediaries. ``open`` is false for existing follows
    and self-pairs.
    """
    direct_edges = follows.first_steps()
    all_pairs = follows.next_steps(direct_edges).selectExpr(
        *PAIR_KEYS, "1 AS via", "true AS open"
    )
    all_pairs = all_pairs.union(direct_edges.selectExpr(*PAIR_KEYS, "0", "false"))
    for pairs in extra_pairs:
        all_pairs = all_pairs.union(
            pairs.selectExpr(*PAIR_KEYS, "0", "user_id != other_id")
        )
    return all_pairs.groupBy(*PAIR_KEYS).agg(
        expr("sum(via) AS via_users"), expr("min(open) AS open")
    )


@dataclass(frozen=True)
class HubCandidates:
    """Candidates reachable through hubs, computed per distinct set of followed hubs."""

    follows: FollowGraph
    sets: HubSets
    beyond: DataFrame

    @classmethod
    def of(
        cls,
        follows: FollowGraph,
        user_attributes: DataFrame | None = None,
        same: Sequence[str] = (),
    ):
        """Build the hub candidates for a follow graph.

        ``user_attributes`` is keyed by ``user_id``. A candidate must match its user on the
        attribute columns listed in ``same``.
        """
        edges_to_hubs = follows.at_hubs(follows.first_steps(), "other_id")
        edges_from_hubs = follows.at_hubs(follows.first_steps(), "user_id")
        if user_attributes is not None:
            edges_to_hubs = follows.hot.join(
                edges_to_hubs,
                user_attributes.select("user_id", *same).dropna(),
                "user_id",
            )
            candidate_attributes = user_attributes.withColumnRenamed(
                "user_id", "other_id"
            )
            edges_from_hubs = follows.hot.join(
                edges_from_hubs, candidate_attributes, "other_id"
            )
        return cls(follows, HubSets.of(edges_to_hubs), edges_from_hubs)

    def add_go_betweens(self, candidates: DataFrame) -> DataFrame:
        """Add each pair's hub intermediary count, ``via_hubs``, to ``via_users``.

        ``candidates`` is the output of ``build_candidate_pairs``.
        """
        candidates = materialize(
            self.follows.hot.join(candidates, self.sets.users, "user_id", "left")
        )
        hub_count_exprs = ("hub_set", "other_id", "via_users AS via_hubs")
        hub_counts = self.sets.summarize(
            self.beyond,
            _INTERMEDIARY_COUNT_EXPR,
            lambda pairs: pairs.filter("asked").selectExpr(*hub_count_exprs),
            asked=candidates.dropna(),
        )
        joined = self.follows.hot.join(
            candidates, hub_counts, ["other_id", "hub_set"], "left"
        )
        return joined.fillna({"via_hubs": 0}).withColumn(
            "via_users", expr("via_users + via_hubs")
        )

    def shortlist(
        self,
        order_by: Sequence[Column | str],
        limit: int,
        attribute_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Return the pairs that could rank in a user's top ``limit`` through hubs alone.

        ``order_by`` ranks by ``via_users``, ``attribute_cols`` and ``other_id``. Each user needs
        the top ``limit`` rows of every bucket (``lane``), plus one for the self-pair and one per
        user they already follow in that bucket, since those pairs are filtered out later.
        """
        hub_sets = self.sets
        base_quotas = hub_sets.users.selectExpr(
            "user_id",
            f"explode(sequence(0L, {hub_sets.side - 1})) AS lane",
            f"{limit + 1:d}L AS places",
        )
        already_followed = self.follows.first_steps().select(
            "user_id", hub_sets.lane(), lit(1)
        )
        quotas = (
            base_quotas.union(already_followed)
            .groupBy("user_id", "lane")
            .agg(expr("sum(places) AS needed"))
        )
        quotas = materialize(quotas.join(hub_sets.users, "user_id"))
        max_quotas = materialize(
            quotas.groupBy("hub_set").agg(expr("max(needed) AS needed"))
        )
        rank = row_number().over(
            Window.partitionBy("tile", "hub_set").orderBy(*order_by)
        )
        ranked = replace(
            hub_sets, gates=join_lookup(hub_sets.gates, max_quotas, ["hub_set"])
        ).summarize(
            self.beyond,
            _INTERMEDIARY_COUNT_EXPR,
            lambda pairs: (
                pairs.withColumns({"place": rank, "lane": hub_sets.lane()})
                .filter("place <= needed")
                .select("hub_set", "lane", "place", "other_id")
            ),
            carried=[*attribute_cols, "needed"],
        )
        required_ranks = quotas.selectExpr(
            "*", "explode(sequence(1, int(needed))) AS place"
        )
        return join_lookup(required_ranks, ranked, ["hub_set", "lane", "place"]).select(
            *PAIR_KEYS
        )

    def tally(self, group_col: Column, attribute_cols: Sequence[str]) -> DataFrame:
        """Count ``pairs`` through hubs by the user's ``group_col``, intermediary count and attributes."""
        candidate_counts = self.sets.summarize(
            self.beyond,
            _INTERMEDIARY_COUNT_EXPR,
            lambda pairs: pairs.groupBy(
                "hub_set", "via_users", *attribute_cols
            ).count(),
            carried=attribute_cols,
        )
        user_counts = self.sets.users.groupBy("hub_set", group_col).agg(
            expr("count(*) AS users")
        )
        joined = join_lookup(candidate_counts, materialize(user_counts), ["hub_set"])
        return joined.selectExpr(
            "* EXCEPT (hub_set, count, users)", "count * users AS pairs"
        )
