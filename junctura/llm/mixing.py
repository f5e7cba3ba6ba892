"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Each source has a target token count. Among the sampling rates that meet the targets, those closest
in relative entropy to one copy per document are ``min(max_copies, exp(tilt * size))``, with one
tilt per source. The tilts minimise the convex dual, whose gradient is expected minus target tokens.
Newton's method solves for them; each step aggregates that gradient and the dual's diagonal Hessian.
Long documents deviate most from one copy, since they meet a target with the fewest changes.

Rates are rounded to integer copy counts by Pareto sampling (Rosén, 1997): each document gets a
random ranking key (``ticket``) based on the fractional part of its rate, and the documents with
the lowest keys in each source get one extra copy until the target is met.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    regexp_count,
)

from junctura.llm.rows import null_safe_key, pack_rows, unpack_rows
from junctura.operators.ordering import with_sort_position
from junctura.operators.skew import join_lookup
from junctura.sources.scratch import materialize, work_folder

MAX_NEWTON_STEPS = 100

# A source has converged once its expected token count is within this tolerance of its target.
_IS_CONVERGED = "abs(expected - target) <= 0.01 + 1e-6 * target"

# At this tilt every document's sampling rate underflows to exactly zero.
_ZERO_RATE_TILT = -1000.0

# Initial width of the ranking key buckets, and the number of sub-buckets per split.
_INITIAL_BUCKET_WIDTH = 1 / 8
_BUCKET_SPLIT_FACTOR = 128


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` in name order, nulls last."""
    sources = with_sort_position(
        docs.select("source").distinct(), asc_nulls_last("source")
    )
    weight = lit([float(weight) for weight in pattern])[col("position") % len(pattern)]
    return sources.select("source", weight.alias("weight"))


@dataclass(frozen=True)
class Mix:
    """A fitted mix. A document's copy count depends only on its row and its source's parameters."""

    sources: DataFrame
    size: Column
    max_copies: int
    seed: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        budget: float = 1.0,
        max_copies: int = 2,
        size: Column | None = None,
        seed: int = 0,
    ) -> Mix:
        """Allocate ``budget`` times the total tokens to sources by ``weights`` (source, weight).

        ``docs`` needs ``doc_id`` and ``source``; ``size`` defaults to the word count of ``text``.
        Targets are capped at ``max_copies`` times the source size, and the excess is redistributed
        by weight. Each source meets its target to within half the size of one of its documents.

        Null is treated as a regular source. Sources without a positive weight are excluded, and
        duplicate weight entries are summed. Documents with no tokens, such as null texts, get no
        copies, and long documents are never truncated. Rows with the same id, source and size,
        including duplicates, share one random draw; null is treated as a regular id. Empty input
        produces an empty mix.
        """
        if budget < 0 or max_copies < 1:
            raise ValueError(
                "budget must not be negative, and max_copies must be at least 1"
            )
        size = greatest((word_count() if size is None else size).cast("long"), lit(0))
        with work_folder(docs.sparkSession, "mix") as work_dir:
            sizes = materialize(_pack_with_keys(docs, size).drop("row"), work_dir)
            histogram = materialize(sizes.groupBy("source", "size").count(), work_dir)
            sources = materialize(_join_source_weights(histogram, weights), work_dir)
            tilts = _solve_tilts(
                histogram,
                _with_targets(sources, budget, max_copies),
                max_copies,
                work_dir,
            )
            draws = _with_draws(join_lookup(sizes, tilts, ["source"]), max_copies, seed)
            source_params = tilts.join(_find_cutoffs(draws, work_dir), "source", "left")
            return cls(materialize(source_params), size, max_copies, seed)

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` to every row.

        Existing columns with these names are replaced.
        """
        return unpack_rows(
            self._with_copies(docs), "size", "source_size", "target", "rate", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the resampled corpus, with each row emitted unchanged once per assigned copy."""
        repeated = explode(array_repeat(lit(0), col("copies")))
        return unpack_rows(self._with_copies(docs).select("row", repeated))

    def _with_copies(self, docs: DataFrame) -> DataFrame:
        df = join_lookup(
            _pack_with_keys(docs, self.size), self.sources, ["source"], "left"
        )
        copies = F.expr("int(floor(rate)) + if(ticket < cutoff, 1, 0)")
        return _with_draws(df, self.max_copies, self.seed).withColumn("copies", copies)


def _pack_with_keys(docs: DataFrame, size: Column) -> DataFrame:
    return pack_rows(docs, id=col("doc_id"), source=null_safe_key("source"), size=size)


def _exact_sum(expr: str) -> Column:
    """Sum doubles as decimals so the result is order-independent and reproducible."""
    return F.expr(f"double(coalesce(sum(CAST({expr} AS decimal(38, 12))), 0))")


def _rate(max_copies: int) -> Column:
    return F.expr(
        f"if(size > 0 AND tilt IS NOT NULL, least({max_copies:d}, exp(tilt * size)), 0D)"
    )


def _join_source_weights(histogram: DataFrame, weights: DataFrame) -> DataFrame:
    source_weights = weights.groupBy(null_safe_key("source").alias("source")).agg(
        _exact_sum("greatest(weight, 0)").alias("weight")
    )
    source_stats = histogram.groupBy("source").agg(
        F.expr("sum(size * count) AS source_size"),
        F.expr("min(nullif(size, 0)) AS shortest"),
        F.expr("max(size) AS longest"),
        _exact_sum("size * count * ln(size)").alias("log_sizes"),
    )
    return source_stats.join(source_weights, "source", "left").fillna({"weight": 0.0})


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add ``target``, raising the tokens per unit of weight until no more sources hit their cap."""
    sources = sources.withColumn("ceiling", col("source_size") * max_copies)
    tokens_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = f"ceiling < weight * {tokens_per_weight!r}D"
        total_tokens, capped_count, capped_tokens, uncapped_weight = sources.agg(
            F.expr("coalesce(sum(source_size), 0)"),
            F.expr(f"count_if({is_capped})"),
            F.expr(f"coalesce(sum(if({is_capped}, ceiling, 0)), 0)"),
            _exact_sum(f"if({is_capped}, 0, weight)"),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn(
                "target", least("ceiling", col("weight") * tokens_per_weight)
            )
        tokens_per_weight = (budget * total_tokens - capped_tokens) / uncapped_weight
        prev_capped_count = capped_count


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, max_copies: int, work_dir: str
) -> DataFrame:
    """Solve for each source's ``tilt``. A histogram suffices, as equal sizes have equal rates."""
    state = materialize(_init_solver_state(sources, max_copies), work_dir)
    for _ in range(MAX_NEWTON_STEPS):
        state = materialize(
            _newton_step(histogram, state.drop("solved"), max_copies), work_dir
        )
        if state.filter("NOT solved").isEmpty():
            return state.select("source", "source_size", "target", "tilt")
    raise ArithmeticError(f"the mix did not converge in {MAX_NEWTON_STEPS} steps")


def _init_solver_state(sources: DataFrame, max_copies: int) -> DataFrame:
    """Return each source's initial tilt and its bounds.

    The bounds are the tilts that give the mean rate to the shortest and longest documents.
    """

    def build_tilt_sql(size: str) -> str:
        return f"""
            CASE WHEN target <= 0 THEN {_ZERO_RATE_TILT}D
                 WHEN target >= ceiling THEN {log(max_copies) + 1}D
                 ELSE ln(target / source_size) / {size} END"""

    return sources.selectExpr(
        "source",
        "source_size",
        "target",
        f"{build_tilt_sql('exp(log_sizes / source_size)')} AS tilt",
        f"least({build_tilt_sql('shortest')}, {build_tilt_sql('longest')}) AS low",
        f"greatest({build_tilt_sql('shortest')}, {build_tilt_sql('longest')}) AS high",
    )


def _newton_step(histogram: DataFrame, state: DataFrame, max_copies: int) -> DataFrame:
    """Take one Newton step per source, falling back to geometric bisection if out of bounds."""
    moments = (
        join_lookup(histogram, state, ["source"])
        .withColumn("rate", _rate(max_copies))
        .groupBy(*state.columns)
        .agg(
            _exact_sum("rate * size * count").alias("expected"),
            _exact_sum(f"if(rate < {max_copies}, rate * size * size * count, 0)").alias(
                "hessian"
            ),
        )
    )
    updated_state = moments.withColumns(
        {
            "solved": F.expr(_IS_CONVERGED),
            "low": F.expr("if(expected < target, tilt, low)"),
            "high": F.expr("if(expected < target, high, tilt)"),
            "step": F.expr("tilt - try_divide(expected - target, hessian)"),
        }
    )
    tilt_sql = """
        CASE WHEN solved THEN tilt
             WHEN step > low AND step < high THEN step
             ELSE sign(low) * sqrt(low * high) END"""
    return updated_state.withColumn("tilt", F.expr(tilt_sql)).select(
        *state.columns, "solved"
    )


def _with_draws(df: DataFrame, max_copies: int, seed: int) -> DataFrame:
    """Add ``rate`` and the ranking key ``ticket``: logit(uniform draw) - logit(fractional rate)."""
    uniform_sql = f"(shiftrightunsigned(xxhash64({seed:d}L, id), 12) + 0.5D) / {2**52}D"
    rank_key_sql = "if(fraction > 0, ln(draw) - ln(1 - draw) - ln(fraction) + ln(1 - fraction), NULL)"
    return (
        df.withColumns({"rate": _rate(max_copies), "draw": F.expr(uniform_sql)})
        .withColumn("fraction", F.expr("rate - floor(rate)"))
        .withColumn("ticket", F.expr(rank_key_sql))
    )


def _find_cutoffs(draws: DataFrame, work_dir: str) -> DataFrame:
    """Find each source's ``cutoff``: the lowest ranking key that would move it away from its target.

    Token counts are aggregated by key bucket, and the bucket where the target is reached is split
    repeatedly. Only the few keys in the final bucket are sorted, regardless of source size.
    """
    base_tokens_sql = "floor(rate) * size AS certain"
    bucket_width = _INITIAL_BUCKET_WIDTH
    df = draws.selectExpr(
        "source", "size", "ticket", "target AS missing", base_tokens_sql
    )
    while True:
        df = df.withColumn("band", floor(col("ticket") / bucket_width))
        cutoff_buckets = materialize(_find_cutoff_buckets(df), work_dir)
        df = join_lookup(
            df.drop("missing", "certain"), cutoff_buckets, ["source", "band"]
        )
        if cutoff_buckets.filter("crowded").isEmpty():
            break
        df = materialize(df.drop("crowded"), work_dir).withColumn("certain", lit(0))
        bucket_width /= _BUCKET_SPLIT_FACTOR
    cutoff_sql = (
        f"min(if(so_far - size / 2 > missing, ticket, (band + 1) * {bucket_width!r}D))"
    )
    return (
        df.groupBy("source", "band", "missing", "ticket")
        .agg(F.expr("sum(size) AS size"))
        .selectExpr(
            "*", "sum(size) OVER (PARTITION BY source ORDER BY ticket) AS so_far"
        )
        .groupBy("source")
        .agg(F.expr(cutoff_sql).alias("cutoff"))
    )


def _find_cutoff_buckets(df: DataFrame) -> DataFrame:
    """Find each source's last bucket (``band``) that starts before the token target is reached."""
    preceding_tokens_sql = """sum(certain) OVER (PARTITION BY source)
        + sum(offered) OVER (PARTITION BY source ORDER BY band) - offered"""
    return (
        df.groupBy("source", "missing", "band")
        .agg(
            F.expr("sum(certain) AS certain"),
            F.expr("sum(if(ticket IS NULL, 0, size)) AS offered"),
            F.expr(
                f"count(*) > {_BUCKET_SPLIT_FACTOR} AND min(ticket) < max(ticket) AS crowded"
            ),
        )
        .withColumn("missing", F.expr(f"missing - ({preceding_tokens_sql})"))
        .filter("band IS NOT NULL AND missing > 0")
        .groupBy("source")
        .agg(
            *(
                max_by(name, "band").alias(name)
                for name in ("band", "missing", "crowded")
            )
        )
    )
