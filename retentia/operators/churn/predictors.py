"""Label, holdout split and feature encoding shared by all churn classifiers.

The default predictors are the segment features, so an online request contains everything needed for a prediction.
Because they are categorical, the data can be aggregated in one pass into weighted distinct rows, which keeps
the cost of iterative fitting and tuning independent of the size of the customer base.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    asinh,
    concat,
    count,
    explode,
    lit,
    when,
)

from retentia.functions.numbers import contract_fold, is_finite
from retentia.operators.features import has_churned
from retentia.runtime import materialize
from retentia.vocabulary import SEGMENT_FEATURES, SEGMENT_MEASURES

# Churn status is the label, so it is excluded from both the predictors and the segmentation to avoid leakage.
CHURN_FEATURES = tuple(
    feature for feature in SEGMENT_FEATURES if feature != "churn_status"
)

HOLDOUT_MODULUS = 5


def build_labelled_rows(model_view: DataFrame) -> DataFrame:
    """Select the id, measures, features and label, plus a ``held_out`` flag for contracts in the test set."""
    return model_view.select(
        "contract_id",
        *SEGMENT_MEASURES,
        *CHURN_FEATURES,
        has_churned().alias("churned"),
        (contract_fold(HOLDOUT_MODULUS) == 0).alias("held_out"),
    )


def materialize_weighted_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Materialize the distinct combinations of label and ``keys``, with their row count as ``weight``.

    Rows are sorted within partitions so that solver sums and random forest sampling do not depend on input order.
    """
    weighted_rows = df.groupBy("churned", *keys).agg(count("*").alias("weight"))
    return materialize(weighted_rows.sortWithinPartitions("churned", *keys))


def category_terms(features: Sequence[str], scope: Column | None = None) -> Column:
    """Build an array of ``<feature>=<category>`` terms, each prefixed with ``<scope>=`` if ``scope`` is given."""
    prefix = [] if scope is None else [scope.cast("string"), lit("=")]
    terms = array(*(concat(*prefix, lit(f"{name}="), name) for name in features))
    return array_compact(terms.cast("array<string>"))


def collect_vocabulary(df: DataFrame, terms: Column) -> list[str]:
    """Collect all distinct terms, however rare. Each gets a model weight, and regularization shrinks the rare ones."""
    return sorted(row[0] for row in df.select(explode(terms)).distinct().collect())


def with_feature_vector(
    df: DataFrame,
    terms: Column,
    vocabulary: Sequence[str],
    numeric_features: Sequence[Column],
) -> DataFrame:
    """Add a sparse ``features`` vector: one indicator per ``vocabulary`` term, followed by ``numeric_features``."""
    numeric_cols = {
        f"_number_{idx}": feature for idx, feature in enumerate(numeric_features)
    }
    df = df.withColumns({**numeric_cols, "_terms": terms})
    input_cols = list(numeric_cols)
    if vocabulary:
        df = CountVectorizerModel.from_vocabulary(
            list(vocabulary), "_terms", "_indicators"
        ).transform(df)
        input_cols.insert(0, "_indicators")
    return (
        VectorAssembler(inputCols=input_cols, outputCol="features")
        .transform(df)
        .drop("_terms", *input_cols)
    )


@dataclass(frozen=True)
class Encoding:
    """Encodes rows as feature vectors. Categories outside the ``vocabulary`` are ignored.

    ``measures`` are log-scaled with ``asinh`` to limit the effect of outliers, and missing values are imputed as 0.
    """

    features: Sequence[str]
    vocabulary: Sequence[str]
    measures: Sequence[str]

    @classmethod
    def fit(cls, df: DataFrame, predictors: Sequence[str]) -> "Encoding":
        """Fit an encoding for ``predictors`` using all categories found in ``df``."""
        features = [name for name in predictors if name in CHURN_FEATURES]
        measures = [name for name in predictors if name not in CHURN_FEATURES]
        return cls(features, collect_vocabulary(df, category_terms(features)), measures)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector column."""
        scaled_measures = [
            when(is_finite(name), asinh(name)).otherwise(0) for name in self.measures
        ]
        return with_feature_vector(
            df, category_terms(self.features), self.vocabulary, scaled_measures
        )


def fit_model(estimator: Estimator, train_df: DataFrame) -> Model:
    """Fit a model and drop its training summary, which would otherwise serialize the SparkSession into every task."""
    model = estimator.fit(train_df)
    if isinstance(model, HasTrainingSummary):
        model._java_obj.setSummary(train_df.sparkSession._jvm.scala.Option.empty())
    return model
