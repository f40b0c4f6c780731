"""Per-segment logistic regression churn classifiers, with a global fallback for small segments.

The global classifier is fitted first. Each segment classifier is then fitted on that segment's rows as a
regularized correction to the global one, so large segments can diverge while small ones are shrunk
towards the global model. The corrections use disjoint sets of terms, so they are all fitted in the same
passes over the data.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, lit, when

from retentia.functions.columns import nested_literal
from retentia.operators.churn import predictors
from retentia.operators.churn.predictors import CHURN_FEATURES
from retentia.operators.joins import union_tables
from retentia.runtime import create_local_dataframe

MIN_SEGMENT_ROWS = 100

# Pseudo-observations that shrink each weight towards 0. They contain only that category, and half are labelled churned.
GLOBAL_PRIOR_ROWS, SEGMENT_PRIOR_ROWS = 8, 400

MAX_SOLVER_ITERATIONS = 1_000
WEIGHT_DECIMALS = 5


@dataclass(frozen=True)
class Scorecard:
    """A logistic classifier whose log-odds are the intercept plus the weight of each predictor's category."""

    intercept: float = 0.0
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)


@dataclass(frozen=True)
class SegmentClassifiers:
    """Segment-specific scorecards keyed by cluster id (``own``), and a global ``fallback`` for all other segments.

    ``segment_version`` is the version of the segment model that the cluster ids refer to.
    """

    fallback: Scorecard
    own: Mapping[int, Scorecard]
    segment_version: str | None = None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``model_scope`` and ``churn_probability`` to a batch or streaming DataFrame with a ``cluster_id``."""
        scorecard_idx = array_position(
            nested_literal(list(self.own), "array<bigint>"), col("cluster_id")
        ).cast("int")
        scored = _with_log_odds(df, [self.fallback, *self.own.values()], scorecard_idx)
        scope = when(scorecard_idx > 0, "cluster").otherwise("global")
        probability = expr("1 / (1 + exp(-log_odds))")
        return scored.withColumns(
            {"model_scope": scope, "churn_probability": probability}
        ).drop("log_odds")


def fit_segment_classifiers(
    train_df: DataFrame, min_rows: int = MIN_SEGMENT_ROWS
) -> SegmentClassifiers:
    """Fit the global classifier, plus one for each segment that has at least ``min_rows`` rows and both classes."""
    weighted_rows = predictors.materialize_weighted_rows(
        train_df, "cluster_id", *CHURN_FEATURES
    )
    count_exprs = (
        expr(f"sum(IF({condition}, weight, 0))")
        for condition in ("churned", "NOT churned")
    )
    class_counts = weighted_rows.groupBy("cluster_id").agg(*count_exprs).collect()
    total_churned, total_retained = (
        sum(row[idx] for row in class_counts) for idx in (1, 2)
    )
    if not (total_churned and total_retained):
        return SegmentClassifiers(
            Scorecard(math.log((total_churned + 0.5) / (total_retained + 0.5))), {}
        )

    weights, (intercept,) = _fit_regularized(
        weighted_rows, lit(0), GLOBAL_PRIOR_ROWS, {"intercept": lit(1.0)}
    )
    fallback = _adjust_scorecard(Scorecard(), 0, intercept, weights[0])
    eligible_ids = sorted(
        cluster_id
        for cluster_id, churned, retained in class_counts
        if churned and retained and churned + retained >= min_rows
    )
    if not eligible_ids:
        return SegmentClassifiers(fallback, {})

    eligible_rows = _with_log_odds(
        weighted_rows.filter(col("cluster_id").isin(eligible_ids)), [fallback], lit(0)
    )
    shared_features = {"shift": lit(1.0), "slope": col("log_odds")}
    weights, (shift, slope) = _fit_regularized(
        eligible_rows, col("cluster_id"), SEGMENT_PRIOR_ROWS, shared_features
    )
    return SegmentClassifiers(
        fallback,
        {
            cluster_id: _adjust_scorecard(fallback, slope, shift, weights[cluster_id])
            for cluster_id in eligible_ids
        },
    )


def _fit_regularized(
    weighted_rows: DataFrame,
    scope: Column,
    prior_rows: int,
    numeric_features: Mapping[str, Column],
) -> tuple[Mapping[int, Mapping[tuple[str, str], float]], list[float]]:
    """Fit (predictor, category) weights per ``scope``, and unpenalized coefficients for ``numeric_features``.

    Regularization uses pseudo-observations, which act like a ridge penalty (Greenland and Mansournia 2015). Spark's
    built-in penalty would be scaled by category frequency, and rare categories would make the solver several times slower.
    """
    terms = predictors.category_terms(CHURN_FEATURES, scope)
    vocabulary = predictors.collect_vocabulary(weighted_rows, terms)
    pseudo_rows = (
        ([term], label, prior_rows // 2) for term in vocabulary for label in (0, 1)
    )
    prior_df = create_local_dataframe(
        weighted_rows.sparkSession,
        pseudo_rows,
        "terms array<string>, label int, weight bigint",
    )
    observed_df = weighted_rows.withColumns(
        {"terms": terms, "label": col("churned").cast("int"), **numeric_features}
    )
    augmented_df = (
        union_tables([observed_df, prior_df])
        .fillna(0, list(numeric_features))
        .coalesce(weighted_rows.rdd.getNumPartitions())
    )

    estimator = LogisticRegression(
        weightCol="weight", fitIntercept=False, maxIter=MAX_SOLVER_ITERATIONS
    )
    train_df = predictors.with_feature_vector(
        augmented_df, col("terms"), vocabulary, list(map(col, numeric_features))
    )
    coefficients = (
        predictors.fit_model(estimator, train_df).coefficients.toArray().tolist()
    )
    weights = defaultdict(dict)
    for term, weight in zip(vocabulary, coefficients):
        scope_id, name, category = term.split("=", 2)
        weights[int(scope_id)][name, category] = weight
    return weights, coefficients[len(vocabulary) :]


def _adjust_scorecard(
    base: Scorecard,
    slope: float,
    shift: float,
    corrections: Mapping[tuple[str, str], float],
) -> Scorecard:
    """Scale ``base`` by ``slope``, then add ``shift`` to its intercept and ``corrections`` to its weights."""
    scaled = {
        (name, category): slope * weight
        for name, by_category in base.weights.items()
        for category, weight in by_category.items()
    }
    weights = {name: {} for name in CHURN_FEATURES}
    for term in sorted(scaled.keys() | corrections.keys()):
        weights[term[0]][term[1]] = round(
            scaled.get(term, 0) + corrections.get(term, 0), WEIGHT_DECIMALS
        )
    return Scorecard(round(slope * base.intercept + shift, WEIGHT_DECIMALS), weights)


def _with_log_odds(
    df: DataFrame, scorecards: Sequence[Scorecard], scorecard_idx: Column
) -> DataFrame:
    """Add ``log_odds``, computed for each row with the scorecard at ``scorecard_idx``."""
    weights = [
        [scorecard.weights.get(name, {}) for scorecard in scorecards]
        for name in CHURN_FEATURES
    ]
    temp_cols = {
        "_card": scorecard_idx,
        "_intercepts": nested_literal(
            [scorecard.intercept for scorecard in scorecards], "array<double>"
        ),
        "_weights": nested_literal(weights, "array<array<map<string,double>>>"),
    }
    weight_exprs = (
        f"coalesce(_weights[{idx}][_card][{name}], 0)"
        for idx, name in enumerate(CHURN_FEATURES)
    )
    log_odds = expr(" + ".join(["_intercepts[_card]", *weight_exprs]))
    return df.withColumns(temp_cols).withColumn("log_odds", log_odds).drop(*temp_cols)
