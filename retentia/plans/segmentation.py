"""Shared setup for jobs that apply a stored segment model to contracts."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from retentia.errors import ModelError
from retentia.operators.cluster_reports import with_personas
from retentia.operators.contract_views import contract_view, model_view
from retentia.operators.features import EXTRACT_RULES, MODEL_RULES
from retentia.operators.kmodes.fitting import count_combinations
from retentia.operators.kmodes.model import SegmentModel, cast_to_categories, assign
from retentia.sources.catalog import Catalog, InputsLike
from retentia.sources.model_store import load_current_model, over_all_versions
from retentia.sources.outputs import OutputStore
from retentia.sources.personas import load_personas
from retentia.sources.schemas import SOURCE_TABLES

VIEW_BUILDERS = {MODEL_RULES: model_view, EXTRACT_RULES: contract_view}


def build_model_rows(catalog: Catalog, rules: str = MODEL_RULES) -> DataFrame:
    """Return all valid contract rows with features derived using ``rules`` at the catalog's as-of time."""

    def build_view() -> DataFrame:
        return VIEW_BUILDERS[rules](*catalog.sources(), catalog.as_of)

    if catalog.inputs.feature_dir is None:
        return build_view()
    cache = OutputStore(catalog.spark, catalog.inputs.feature_dir)
    return cache.table_once(
        f"{rules}_view_{catalog.as_of:%Y%m%d_%H%M%S}_{catalog.fingerprint(SOURCE_TABLES)}",
        build_view,
    )


class Segmentation:
    """Contracts segmented by the model version specified in ``inputs``, or the latest by default."""

    def __init__(
        self, spark: SparkSession, inputs: InputsLike, model_required: bool = False
    ):
        self.catalog = Catalog(spark, inputs)
        self.catalog.open_all((*SOURCE_TABLES, "segment_modes", "personas"))
        self.model = load_current_model(self.catalog, model_required)

    @cached_property
    def personas(self) -> DataFrame:
        """The personas of the model's clusters."""
        return load_personas(self.catalog, self.model)

    def standard_model(self) -> SegmentModel:
        """Return the model, raising ``ModelError`` unless it uses the standard segment features.

        Jobs that recompute the segment features cannot use a model trained on other columns.
        """
        if self.model.rules != MODEL_RULES:
            raise ModelError(
                f"This job needs a model of the segment features, which {self.model.version} is not."
            )
        return self.model

    def over_all_versions(
        self, compute: Callable[[list[SegmentModel]], DataFrame]
    ) -> DataFrame:
        """Apply ``compute`` to batches of stored versions that share the model's features, and union the results."""
        return over_all_versions(self.catalog, self.model, compute)

    def place(self, df: DataFrame) -> DataFrame:
        """Assign each row to its nearest mode, using only the model features present in ``df``."""
        restricted_model = self.model.restricted_to(df.columns)
        return assign(
            cast_to_categories(df, restricted_model.features), restricted_model
        )

    def contracts(self) -> DataFrame:
        """Return every contract row with its features, ``cluster_id`` and ``distance``."""
        return self.place(build_model_rows(self.catalog, self.model.rules))

    def scored(self) -> DataFrame:
        """Return ``contracts()`` with persona, risk and recommended action added."""
        return with_personas(self.contracts(), self.personas)

    def combinations(self) -> DataFrame:
        """Return the distinct combinations of model feature values, with their row counts as ``weight``."""
        return count_combinations(
            build_model_rows(self.catalog, self.model.rules), self.model.features
        )

    def points(self) -> DataFrame:
        """Return ``combinations()`` with cluster assignments."""
        return assign(self.combinations(), self.model)
