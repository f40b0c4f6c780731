"""Churn classifier selection and hyperparameter tuning with cross-validation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, when

from retentia.functions.numbers import hashed_uniform
from retentia.operators.churn.metrics import classification_metrics
from retentia.operators.churn.predictors import (
    CHURN_FEATURES,
    Encoding,
    fit_model,
    materialize_weighted_rows,
)
from retentia.operators.joins import union_tables
from retentia.runtime import run_concurrently, create_local_dataframe, materialize
from retentia.settings import CHURN_ALGORITHMS, require
from retentia.vocabulary import SEGMENT_MEASURES

FOLDS = 5
MAX_TRIALS = 50

# Maps each algorithm to its candidate hyperparameter sets, keyed by Spark ML parameter name.
SearchSpace = Mapping[str, Sequence[Mapping[str, float]]]

# maxIter is only an upper bound: solvers stop at convergence, and boosting stops early on the validation fold.
SEARCH_SPACE = {
    "gradient_boosting": [
        {"maxIter": 200, "stepSize": 0.3, "validationTol": 1e-3, "maxDepth": depth}
        for depth in (2, 3)
    ],
    "random_forest": [
        {"numTrees": 60, "minInstancesPerNode": 5, "maxDepth": depth}
        for depth in (5, 8)
    ],
    "logistic_regression": [
        {"maxIter": 1_000, "regParam": penalty} for penalty in (0.003, 0.03, 0.3)
    ],
}

_REPORT_SCHEMA = """algorithm string, train_rows bigint, test_rows bigint, cv_auc double, test_auc double,
    test_precision double, test_recall double, passes boolean, chosen boolean"""


@dataclass(frozen=True)
class TunedClassifier:
    """A classifier refitted on the full training set with its best hyperparameters.

    ``model`` is None if the training set has fewer than two classes.
    """

    algorithm: str
    settings: Mapping[str, float]
    cv_auc: float | None
    encoding: Encoding
    model: Model | None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``churn_probability`` column."""
        scored_df = self.model.transform(self.encoding.apply(df))
        return scored_df.select(
            *df.columns,
            vector_to_array(col("probability"))[1].alias("churn_probability"),
        )


class _Trial(NamedTuple):
    area: float
    boosted_trees: int


def compare_classifiers(
    df: DataFrame,
    search_space: SearchSpace,
    predictors: Sequence[str],
    threshold: float,
    seed: int,
) -> tuple[DataFrame, TunedClassifier | None]:
    """Tune each algorithm in ``search_space`` on the training set and evaluate it on the holdout set.

    Returns a report with one row per algorithm, and the classifier with the best cross-validated
    ROC AUC. The holdout set is not used for model selection.
    """
    _validate_choices("algorithms", list(search_space), CHURN_ALGORITHMS)
    _validate_choices("predictors", predictors, (*CHURN_FEATURES, *SEGMENT_MEASURES))
    grid_sizes = list(map(len, search_space.values()))
    require(
        all(grid_sizes) and sum(grid_sizes) <= MAX_TRIALS,
        f"Give settings for every algorithm, at most {MAX_TRIALS} in all.",
    )
    fold = when(~col("held_out"), floor(hashed_uniform(seed, "contract_id") * FOLDS))
    weighted_df = materialize_weighted_rows(
        df.withColumn("fold", fold), "held_out", "fold", *predictors
    )
    split_sizes = dict(weighted_df.groupBy("held_out").sum("weight").collect())

    train_df = weighted_df.filter("NOT held_out")
    classifiers = _tune_classifiers(
        train_df,
        Encoding.fit(train_df, predictors),
        dict(sorted(search_space.items())),
        seed,
    )
    best = max(
        (clf for clf in classifiers if clf.cv_auc is not None),
        key=lambda clf: clf.cv_auc,
        default=None,
    )
    metrics = _evaluate_on_holdout(
        classifiers, weighted_df.filter("held_out"), threshold
    )
    report_rows = [
        (
            clf.algorithm,
            split_sizes.get(False, 0),
            split_sizes.get(True, 0),
            clf.cv_auc,
            *metrics[clf.algorithm],
            clf is best,
        )
        for clf in classifiers
    ]
    return create_local_dataframe(df.sparkSession, report_rows, _REPORT_SCHEMA), best


def _validate_choices(
    option_name: str, selected: Sequence[str], allowed: Sequence[str]
) -> None:
    unknown = sorted(set(selected) - set(allowed))
    require(
        bool(selected) and not unknown,
        f"Unknown {option_name} {unknown}; choose from {allowed}.",
    )


def _tune_classifiers(
    train_df: DataFrame, encoding: Encoding, search_space: SearchSpace, seed: int
) -> list[TunedClassifier]:
    """Cross-validate each algorithm and refit it with its best hyperparameters.

    All algorithms share one thread pool, so slow boosting fits do not block the others.
    """
    fold_labels = train_df.select("fold", "churned").distinct().collect()
    if len({row["churned"] for row in fold_labels}) < 2:
        return [
            TunedClassifier(algorithm, {}, None, encoding, None)
            for algorithm in search_space
        ]
    # A fold can be evaluated only if its training and validation splits each contain both classes.
    folds = [
        fold
        for fold in range(FOLDS)
        if len({(fold_id == fold, churned) for fold_id, churned in fold_labels}) == 4
    ]
    encoded_df = materialize(
        encoding.apply(train_df).selectExpr(
            "features", "int(churned) AS label", "weight", "fold"
        )
    )

    def run_trial(algorithm: str, candidate: int, fold: int) -> _Trial:
        split_df = encoded_df.withColumn("left_out", col("fold") == fold)
        params = search_space[algorithm][candidate]
        if algorithm == "gradient_boosting":
            model = _fit_classifier(
                split_df,
                algorithm,
                {**params, "validationIndicatorCol": "left_out"},
                seed,
            )
        else:
            model = _fit_classifier(
                split_df.filter("NOT left_out"), algorithm, params, seed
            )
        evaluator = BinaryClassificationEvaluator(weightCol="weight", numBins=0)
        num_trees = model.getNumTrees if algorithm == "gradient_boosting" else 0
        return _Trial(
            evaluator.evaluate(model.transform(split_df.filter("left_out"))), num_trees
        )

    trial_keys = [
        (name, i, fold)
        for name, grid in search_space.items()
        for i in range(len(grid))
        for fold in folds
    ]
    trials = dict(
        zip(
            trial_keys,
            run_concurrently(
                train_df.sparkSession, (partial(run_trial, *key) for key in trial_keys)
            ),
        )
    )

    def refit(algorithm: str) -> TunedClassifier:
        candidates = range(len(search_space[algorithm])) if folds else ()
        mean_aucs = {
            candidate: fmean(trials[algorithm, candidate, fold].area for fold in folds)
            for candidate in candidates
        }
        best_candidate = max(mean_aucs, key=mean_aucs.get, default=0)
        params = dict(search_space[algorithm][best_candidate])
        if num_trees := max(
            (trials[algorithm, best_candidate, fold].boosted_trees for fold in folds),
            default=0,
        ):
            params["maxIter"] = num_trees
        model = _fit_classifier(encoded_df, algorithm, params, seed)
        return TunedClassifier(
            algorithm, params, mean_aucs.get(best_candidate), encoding, model
        )

    return run_concurrently(
        train_df.sparkSession, (partial(refit, algorithm) for algorithm in search_space)
    )


def _evaluate_on_holdout(
    classifiers: Sequence[TunedClassifier], holdout_df: DataFrame, threshold: float
) -> dict[str, tuple]:
    """Return each algorithm's AUC, precision and recall, and whether all three meet their minimums."""
    results = {clf.algorithm: (None, None, None, False) for clf in classifiers}
    predictions = [
        clf.predict(holdout_df).withColumn("algorithm", lit(clf.algorithm))
        for clf in classifiers
        if clf.model
    ]
    if predictions:
        for row in classification_metrics(
            union_tables(predictions), ["algorithm"], threshold, "weight"
        ).collect():
            metrics = row["auc"], row["test_precision"], row["test_recall"]
            results[row["algorithm"]] = (
                *metrics,
                None not in metrics and not row["degraded"],
            )
    return results


def _fit_classifier(
    train_df: DataFrame, algorithm: str, params: Mapping[str, object], seed: int
) -> Model:
    estimators = {
        "gradient_boosting": partial(GBTClassifier, seed=seed),
        "random_forest": partial(RandomForestClassifier, seed=seed),
        "logistic_regression": LogisticRegression,
    }
    return fit_model(estimators[algorithm](weightCol="weight", **params), train_df)
