"""Link prediction: estimate which indirect connections a user is likely to follow.

A fraction of FOLLOWS links is held out. Each two-hop connection in the remaining graph is an
example, labelled positive if it is a holdout link. Examples reached through hubs are counted per
feature combination rather than enumerated. Weights are constrained to be non-negative so scores
are monotonic in each feature, which the hub candidate shortlists rely on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from junctura.operators.learning import LogisticModel, fit_logistic
from junctura.operators.ordering import top_per_group
from junctura.operators.social.graph import (
    ENDPOINT_COLUMNS,
    FOLLOWS,
    FRIENDS_WITH,
    SocialGraph,
    expand_link_directions,
    user_cities,
)
from junctura.operators.social.hubs import PAIR_KEYS, FollowGraph
from junctura.operators.social.suggestions import HubCandidates, build_candidate_pairs
from junctura.sources.scratch import materialize

HOLDOUT_LINK_PERCENT = 20
TEST_USER_PERCENT = 30

# SQL predicates for direct user-candidate relationships, with direction relative to the user.
RELATIONSHIP_FILTERS = {
    "friends": f"rel_type = '{FRIENDS_WITH}'",
    "messaged": "rel_type = 'MESSAGED'",
    "liked": "rel_type = 'LIKED' AND outgoing",
    "liked_back": "rel_type = 'LIKED' AND NOT outgoing",
    "follows_user": f"rel_type = '{FOLLOWS}' AND NOT outgoing",
}

FEATURES = ("ln(via_users)", "popularity", "same_city", *RELATIONSHIP_FILTERS)

_EXAMPLE_GROUP_KEYS = (
    "is_test",
    "via_users",
    "popularity",
    "same_city",
    *RELATIONSHIP_FILTERS,
    "follows",
)


def _in_hash_sample(percent: int, *columns: str) -> Column:
    """Return a hash-based sampling predicate that is deterministic across runs and retries."""
    return expr(f"pmod(xxhash64({', '.join(columns)}), 100) < {percent}")


class _LinkFeatures:
    """User and pair features, computed with ``pairs`` as the complete set of FOLLOWS links."""

    def __init__(self, graph: SocialGraph, pairs: DataFrame):
        self.follows = follows = FollowGraph.of(pairs, graph.hot)
        popularity = follows.pairs.groupBy(expr("dst_id AS user_id")).agg(
            expr("round(ln(count(*)), 1) AS popularity")
        )
        self.traits = materialize(
            user_cities(graph.users).join(popularity, "user_id", "left")
        )
        other_links = graph.links.filter(col("rel_type") != FOLLOWS).select(
            *ENDPOINT_COLUMNS, "rel_type"
        )
        self.ties = (
            expand_link_directions(
                other_links.union(follows.pairs.withColumn("rel_type", lit(FOLLOWS)))
            )
            .filter(" OR ".join(f"({cond})" for cond in RELATIONSHIP_FILTERS.values()))
            .groupBy(expr("u_id AS user_id"), expr("v_id AS other_id"))
            .agg(
                *(
                    expr(f"max({cond}) AS {name}")
                    for name, cond in RELATIONSHIP_FILTERS.items()
                )
            )
        )
        self.has_hubs = follows.hubs is not None
        if self.has_hubs:
            self.anywhere = HubCandidates.of(follows, self.traits)
            self.nearby = HubCandidates.of(follows, self.traits, same=["city"])

    def features(self, *extra_pairs: DataFrame) -> DataFrame:
        """Build features for pairs connected by more than hub paths, plus ``extra_pairs``."""
        if self.has_hubs:
            candidates = self.anywhere.add_go_betweens(
                build_candidate_pairs(self.follows, self.ties, *extra_pairs)
            )
        else:
            candidates = build_candidate_pairs(self.follows)
        candidates = candidates.filter("via_users > 0").join(
            self.ties, PAIR_KEYS, "left"
        )
        candidate_attrs = self.traits.toDF("other_id", "other_city", "popularity")
        candidates = self.follows.hot.join(candidates, candidate_attrs, "other_id")
        candidates = self.follows.hot.join(
            candidates, self.traits.drop("popularity"), "user_id"
        )
        return candidates.withColumn("same_city", expr("city = other_city")).fillna(
            False
        )


def example_counts(graph: SocialGraph) -> DataFrame:
    """Count the example ``pairs`` for each combination of features and label."""
    pairs = graph.pairs(FOLLOWS)
    is_holdout = _in_hash_sample(HOLDOUT_LINK_PERCENT, *ENDPOINT_COLUMNS)
    holdout = pairs.filter(is_holdout).toDF(*PAIR_KEYS).withColumn("follows", lit(True))
    builder = _LinkFeatures(graph, pairs.filter(~is_holdout))
    is_test = _in_hash_sample(TEST_USER_PERCENT, "user_id").alias("is_test")
    self_pairs = graph.users.selectExpr("user_id", "user_id AS other_id")
    examples = (
        builder.features(holdout, self_pairs)
        .join(holdout, PAIR_KEYS, "left")
        .select("*", is_test)
    )
    counts = examples.filter("open").selectExpr(*_EXAMPLE_GROUP_KEYS, "1L AS pairs")
    if builder.has_hubs:
        # Count all hub pairs as having no shared city or direct relationship. Then move same-city
        # pairs to their own groups and subtract pairs already enumerated with their full features.
        base_cols = ("is_test", "via_users", "popularity")
        same_city_counts = builder.nearby.tally(is_test, ["popularity"])
        for delta in (
            builder.anywhere.tally(is_test, ["popularity"]),
            same_city_counts.selectExpr(
                *base_cols, "stack(2, true, pairs, false, -pairs) AS (same_city, pairs)"
            ),
            examples.filter("via_hubs > 0")
            .withColumn("via_users", col("via_hubs"))
            .selectExpr(*base_cols, "same_city", "-1L AS pairs"),
        ):
            counts = counts.unionByName(delta, allowMissingColumns=True)
    totals = (
        counts.fillna(False)
        .groupBy(*_EXAMPLE_GROUP_KEYS)
        .agg(expr("sum(pairs) AS pairs"))
    )
    return materialize(totals.filter("pairs != 0"))


def _fit(counts: DataFrame) -> LogisticModel:
    return fit_logistic(counts, FEATURES, "follows", non_negative=True, weight="pairs")


def train(graph: SocialGraph) -> LogisticModel:
    return _fit(example_counts(graph))


def predict(graph: SocialGraph, model: LogisticModel, limit: int = 5) -> DataFrame:
    """Return each user's top candidates, with their ``score`` and supporting features."""
    builder = _LinkFeatures(graph, graph.pairs(FOLLOWS))
    shortlists = []
    tiebreakers = [desc("popularity"), "other_id"]
    if builder.has_hubs:
        for candidates, same_city in (
            (builder.anywhere, False),
            (builder.nearby, True),
        ):
            score = model.probability(
                same_city=same_city, **dict.fromkeys(RELATIONSHIP_FILTERS, False)
            )
            shortlists.append(
                candidates.shortlist(
                    [score.desc(), *tiebreakers], limit, ["popularity"]
                )
            )
    scored = (
        builder.features(*shortlists)
        .filter("open")
        .withColumn("score", model.probability())
    )
    return top_per_group(
        scored, ["user_id"], [desc("score"), *tiebreakers], limit
    ).selectExpr(
        "user_id",
        "place",
        "other_id AS suggested_id",
        "score",
        "via_users",
        "same_city",
        *RELATIONSHIP_FILTERS,
    )


def evaluate(graph: SocialGraph) -> DataFrame:
    """Evaluate the model and a common-neighbours baseline on the holdout links.

    Test users are excluded from training. ``auc`` is the probability that one of their holdout
    links scores higher than one of their negative candidates, with ties counting as half.
    """
    counts = example_counts(graph)
    model = _fit(counts.filter("NOT is_test"))
    # Scores come from a few discrete features, so the window has few distinct values to sort.
    score_counts = (
        counts.filter("is_test")
        .withColumns(
            {"model": model.probability(), "go_betweens": expr("double(via_users)")}
        )
        .unpivot(["follows", "pairs"], ["model", "go_betweens"], "ranking", "score")
        .groupBy("ranking", "score")
        .agg(
            expr("sum(if(follows, pairs, 0)) AS hits"),
            expr("sum(if(follows, 0, pairs)) AS misses"),
        )
        .selectExpr(
            "*",
            "sum(misses) OVER (PARTITION BY ranking ORDER BY score) AS misses_so_far",
        )
    )
    return score_counts.groupBy("ranking").agg(
        expr("sum(hits + misses) AS candidates"),
        expr("sum(hits) AS hidden_links"),
        expr("""try_divide(sum(hits * (misses_so_far - misses / 2)),
                          double(sum(hits)) * sum(misses)) AS auc"""),
    )
