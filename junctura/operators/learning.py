"""Logistic regression on a few discrete features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from junctura.sources.scratch import materialize, work_folder


@dataclass(frozen=True)
class LogisticModel:
    intercept: float
    weights: Mapping[str, float]

    def probability(self, **overrides: float) -> Column:
        """Build a native probability expression; ``overrides`` replace features with constants."""
        terms = [
            f"{w!r}D * double({overrides.get(name, name)})"
            for name, w in self.weights.items()
        ]
        return expr(f"1 / (1 + exp(-({' + '.join([f'{self.intercept!r}D', *terms])})))")


def fit_logistic(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    non_negative: bool = False,
    weight: str = "1",
) -> LogisticModel:
    """Fit a logistic regression of a boolean ``label`` on ``features``, given as SQL expressions.

    Each row represents ``weight`` examples. Identical examples are first aggregated into one
    weighted row, so the optimizer iterates over distinct feature values rather than the full data.
    Returns an intercept-only model unless both classes are present.
    """
    feature_array = expr(
        f"array({', '.join(f'double({feature})' for feature in features)}) AS values"
    )
    grouped = examples.groupBy(feature_array, expr(f"double({label}) AS label"))
    weighted_examples = grouped.agg(expr(f"sum({weight}) AS count"))
    with work_folder(examples.sparkSession, "logistic") as work_dir:
        training_data = materialize(weighted_examples, work_dir)
        class_counts = dict(training_data.groupBy("label").sum("count").collect())
        if len(class_counts) < 2:
            return LogisticModel(
                log((class_counts.get(1.0, 0) + 1) / (class_counts.get(0.0, 0) + 1)), {}
            )
        estimator = LogisticRegression(
            weightCol="count",
            regParam=1 / sum(class_counts.values()),
            maxIter=40,
            tol=1e-4,
        )
        if non_negative:
            lower_bounds = Matrices.dense(1, len(features), [0.0] * len(features))
            estimator.setLowerBoundsOnCoefficients(lower_bounds)
        model = estimator.fit(
            training_data.withColumn("features", array_to_vector(col("values")))
        )
        weights = model.coefficients.toArray().tolist()
        return LogisticModel(model.intercept, dict(zip(features, weights)))
