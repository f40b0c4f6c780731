"""K-modes as a Spark ML estimator and model, for use in a ``Pipeline``."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasMaxIter, HasPredictionCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from retentia.functions.columns import column
from retentia.operators.kmodes.fitting import FitResult, fit, materialize_combinations
from retentia.operators.kmodes.model import SegmentModel, cast_to_categories, assign
from retentia.settings import KModesSettings


class KModes(
    Estimator,
    HasInputCols,
    HasPredictionCol,
    HasMaxIter,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Clusters rows by ``inputCols``. Values are compared as strings, and null is its own category.

    >>> model = KModes(inputCols=["region", "value_band"], k=4, initMode="cao").fit(df)
    >>> model.transform(df).groupBy("prediction").count()
    """

    k = Param(Params._dummy(), "k", "number of clusters", TypeConverters.toInt)
    initMode = Param(
        Params._dummy(),
        "initMode",
        "how to choose starting modes: huang or cao",
        TypeConverters.toString,
    )
    numStarts = Param(
        Params._dummy(), "numStarts", "number of random starts", TypeConverters.toInt
    )

    def __init__(self, **params):
        super().__init__()
        defaults = KModesSettings()
        self._setDefault(
            k=defaults.clusters,
            initMode=defaults.init,
            numStarts=defaults.starts,
            maxIter=defaults.max_iterations,
            seed=defaults.seed,
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "KModesModel":
        settings = KModesSettings(
            *map(self.getOrDefault, ("k", "initMode", "numStarts", "maxIter", "seed"))
        )
        column_mapping = _internal_column_names(self.getInputCols())
        features_df = dataset.select(
            *(
                column(name).alias(internal_name)
                for internal_name, name in column_mapping.items()
            )
        )
        summary = fit(
            materialize_combinations(features_df, list(column_mapping)),
            list(column_mapping),
            settings,
        )
        model = KModesModel(
            inputCols=self.getInputCols(),
            predictionCol=self.getPredictionCol(),
            modes=[list(mode) for mode in summary.final.model.modes],
        )
        model.summary = summary
        return model


class KModesModel(
    Model, HasInputCols, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds the index of the nearest mode as ``predictionCol`` to a batch or streaming DataFrame.

    ``summary`` holds the cluster sizes, costs and iteration count of the fit; it is ``None`` on a loaded model.
    """

    modes = Param(
        Params._dummy(),
        "modes",
        "per cluster, a value for each input column",
        TypeConverters.toList,
    )

    def __init__(self, **params):
        super().__init__()
        self.summary: FitResult | None = None
        self._set(**params)

    def segment_model(self) -> SegmentModel:
        """Return the modes as a ``SegmentModel``, the format stored in the model registry."""
        return SegmentModel.numbered(self.getInputCols(), self.getOrDefault("modes"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        column_mapping = _internal_column_names(self.getInputCols())
        features_df = dataset.select(
            struct("*").alias("row"),
            *(
                column(name).alias(internal_name)
                for internal_name, name in column_mapping.items()
            ),
        )
        predictions = assign(
            cast_to_categories(features_df, list(column_mapping)),
            replace(self.segment_model(), features=tuple(column_mapping)),
        )
        return predictions.select(
            "row.*", col("cluster_id").alias(self.getPredictionCol())
        )


def _internal_column_names(columns: Sequence[str]) -> dict[str, str]:
    """Map internal aliases to input columns, avoiding collisions with columns added by fitting and assignment."""
    return {f"feature_{index}": name for index, name in enumerate(columns)}
