"""Persistence for segment models and category dictionaries."""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, lit

from retentia.errors import ModelError
from retentia.operators.encoding import ENTRY_SCHEMA, CategoryDictionary
from retentia.operators.joins import union_tables
from retentia.operators.kmodes.model import SegmentModel
from retentia.runtime import collect_bounded, store
from retentia.settings import MAX_CLUSTERS
from retentia.sources.catalog import Catalog
from retentia.sources.filesystem import Location, to_safe_folder_name
from retentia.vocabulary import SEGMENT_FEATURES

VERSION_FORMAT = "%Y%m%d_%H%M%S"
PUBLISHED_MARKER = "_PUBLISHED"
DICTIONARY_FILE = "_dictionary.json"

# Approximate number of modes per batch for jobs that process every model version.
MODES_PER_PASS = 5_000

EMPTY_MODEL = SegmentModel(SEGMENT_FEATURES)


class ModelRegistry:
    """File-based model registry with one subdirectory per immutable, timestamped version.

    The latest version is the highest one that has the published marker. The marker is written
    last, so an interrupted run leaves the previous version active.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._root = Location(spark, folder)

    def versions(self) -> list[str]:
        """Return the published versions, oldest first."""
        return sorted(map(unquote, self._root.folders_holding(PUBLISHED_MARKER)))

    def publish(
        self,
        model: SegmentModel,
        settings: Mapping[str, object],
        dictionary: CategoryDictionary | None = None,
    ) -> str:
        """Publish a model with its training settings and dictionary, and return the new version."""
        version = self._new_version()
        self._write(replace(model, version=version), settings, dictionary)
        return version

    def adopt(self, model: SegmentModel) -> None:
        """Import an external model under its existing version, unless that version is already published."""
        if model.version not in self.versions():
            self._write(model, {}, None)

    def load(self, version: str | None = None) -> SegmentModel:
        """Load the given model version, defaulting to the latest."""
        version_dir = self._published(version)
        metadata = json.loads((version_dir / "settings.json").read_text())
        mode_rows = collect_bounded(
            self._spark.read.parquet((version_dir / "modes").path),
            MAX_CLUSTERS,
            "modes",
        )
        return replace(
            _latest_model_from_rows(mode_rows, metadata["features"]),
            rules=metadata["rules"],
        )

    def settings(self, version: str | None = None) -> dict:
        """Return the features and settings of the given version, defaulting to the latest."""
        return json.loads((self._published(version) / "settings.json").read_text())

    def dictionary(self, version: str | None = None) -> CategoryDictionary:
        """Load the category dictionary of the given version, defaulting to the latest."""
        return load_dictionary(
            self._spark, (self._published(version) / "dictionary").path
        )

    def _published(self, version: str | None) -> Location:
        versions = self.versions()
        if not versions:
            raise ModelError(f"No model is stored in {self._root}.")
        if version and version not in versions:
            raise ModelError(f"Model version {version} is not stored in {self._root}.")
        return self._root / to_safe_folder_name(version or versions[-1])

    def _write(
        self,
        model: SegmentModel,
        settings: Mapping[str, object],
        dictionary: CategoryDictionary | None,
    ) -> None:
        version_dir = self._root / to_safe_folder_name(model.version)
        metadata = {"features": model.features, "rules": model.rules, **settings}
        (version_dir / "settings.json").write_text(
            json.dumps(metadata, indent=2, default=str)
        )
        modes_df = model.to_table(self._spark).select(
            lit(model.version).alias("model_version"), "*"
        )
        modes_df.coalesce(1).write.parquet(
            (version_dir / "modes").claim(), mode="overwrite"
        )
        if dictionary:
            save_dictionary(dictionary, (version_dir / "dictionary").path)
        (version_dir / PUBLISHED_MARKER).write_text("")

    def _new_version(self) -> str:
        """Generate a version from the current UTC time, advancing past published versions and incomplete writes."""
        timestamp = datetime.now(timezone.utc).replace(tzinfo=None)
        for version in self.versions():
            with suppress(ValueError):
                timestamp = max(timestamp, datetime.strptime(version, VERSION_FORMAT))
        while (self._root / timestamp.strftime(VERSION_FORMAT)).exists():
            timestamp += timedelta(seconds=1)
        return timestamp.strftime(VERSION_FORMAT)


def load_current_model(catalog: Catalog, required: bool = False) -> SegmentModel:
    """Load the model version configured in the inputs, defaulting to the latest.

    Raises ``ModelError`` if the configured version is missing. If no model is stored, returns
    ``EMPTY_MODEL``, or raises when ``required`` is set.
    """
    version = catalog.inputs.model_version
    if catalog.inputs.model_dir:
        registry = ModelRegistry(catalog.spark, catalog.inputs.model_dir)
        return (
            registry.load(version)
            if version or required or registry.versions()
            else EMPTY_MODEL
        )

    model = EMPTY_MODEL
    if catalog.exists("segment_modes"):
        modes_df = catalog.table("segment_modes")
        filtered_df = (
            modes_df.filter(col("model_version") == version) if version else modes_df
        )
        model = _load_latest_model(filtered_df)
    if not model.modes and (version or required):
        raise ModelError(
            f"Model version {version} is not stored."
            if version
            else "No segment model is stored."
        )
    return model


def load_previous_model(catalog: Catalog, model: SegmentModel) -> SegmentModel:
    """Load the latest version before ``model`` with the same features, falling back to ``model`` itself."""
    if catalog.inputs.model_dir:
        registry = ModelRegistry(catalog.spark, catalog.inputs.model_dir)
        older_models = (
            registry.load(version)
            for version in reversed(registry.versions())
            if version < model.version
        )
        return next(_filter_compatible_models(older_models, model), model)
    previous_model = _load_latest_model(
        catalog.table("segment_modes").filter(col("model_version") < model.version)
    )
    return previous_model if previous_model.modes else model


def over_all_versions(
    catalog: Catalog,
    current_model: SegmentModel,
    compute: Callable[[list[SegmentModel]], DataFrame],
) -> DataFrame:
    """Apply ``compute`` to all stored versions with the same features as ``current_model`` and union the results.

    Versions are processed in batches, oldest first, to support any number of them. Each full batch's
    result is materialized before the next batch is loaded. If no model is stored, ``compute``
    receives ``[EMPTY_MODEL]``.
    """
    result_dfs, batch = [], []
    for model in _iter_model_versions(catalog, current_model):
        if sum(len(batched_model.modes) for batched_model in batch) >= MODES_PER_PASS:
            result_dfs.append(store(compute(batch)))
            batch = []
        batch.append(model)
    return union_tables([*result_dfs, compute(batch or [EMPTY_MODEL])])


def save_dictionary(dictionary: CategoryDictionary, path: str) -> None:
    """Write a category dictionary as a Parquet table, overwriting any existing one at ``path``."""
    location = Location(dictionary.entries.sparkSession, path)
    dictionary.entries.write.parquet(location.claim(), mode="overwrite")
    metadata = {
        name: value for name, value in vars(dictionary).items() if name != "entries"
    }
    (location / DICTIONARY_FILE).write_text(json.dumps(metadata))


def load_dictionary(spark: SparkSession, path: str) -> CategoryDictionary:
    """Load a category dictionary written by ``save_dictionary``."""
    metadata_file = Location(spark, path) / DICTIONARY_FILE
    if not metadata_file.exists():
        raise ModelError(f"No dictionary has been fitted and stored at {path}.")
    return CategoryDictionary(
        spark.read.schema(ENTRY_SCHEMA).parquet(path),
        **json.loads(metadata_file.read_text()),
    )


def _iter_model_versions(
    catalog: Catalog, current_model: SegmentModel
) -> Iterator[SegmentModel]:
    if catalog.inputs.model_dir:
        registry = ModelRegistry(catalog.spark, catalog.inputs.model_dir)
        yield from _filter_compatible_models(
            map(registry.load, registry.versions()), current_model
        )
    elif catalog.exists("segment_modes"):
        modes_df = catalog.table("segment_modes")
        # The page size exceeds any valid model's row count. A page's last version may be truncated,
        # so the next page starts from that version.
        while (
            len(page := modes_df.orderBy("model_version").take(2 * MODES_PER_PASS))
            == 2 * MODES_PER_PASS
        ):
            *complete_models, last_model = _models_from_rows(page, SEGMENT_FEATURES)
            if not complete_models:
                raise ModelError(
                    f"Model version {last_model.version} has more than {MAX_CLUSTERS} rows."
                )
            yield from complete_models
            modes_df = catalog.table("segment_modes").filter(
                col("model_version") >= last_model.version
            )
        yield from _models_from_rows(page, SEGMENT_FEATURES)


def _filter_compatible_models(
    models: Iterable[SegmentModel], reference: SegmentModel
) -> Iterator[SegmentModel]:
    return (
        model
        for model in models
        if (model.features, model.rules) == (reference.features, reference.rules)
    )


def _load_latest_model(modes_df: DataFrame) -> SegmentModel:
    return _latest_model_from_rows(
        modes_df.orderBy(desc("model_version")).take(MAX_CLUSTERS + 1), SEGMENT_FEATURES
    )


def _latest_model_from_rows(rows: list[Row], features: Sequence[str]) -> SegmentModel:
    return [EMPTY_MODEL, *_models_from_rows(rows, features)][-1]


def _models_from_rows(
    rows: list[Row], features: Sequence[str]
) -> Iterator[SegmentModel]:
    sorted_rows = sorted(
        rows, key=lambda row: (row["model_version"], row["cluster_id"])
    )
    for version, version_rows in groupby(
        sorted_rows, key=lambda row: row["model_version"]
    ):
        cluster_modes = {
            row["cluster_id"]: tuple(row[feature] for feature in features)
            for row in version_rows
        }
        if len(cluster_modes) > MAX_CLUSTERS:
            raise ModelError(
                f"Model version {version} has more than {MAX_CLUSTERS} clusters."
            )
        yield SegmentModel(
            tuple(features),
            tuple(cluster_modes),
            tuple(cluster_modes.values()),
            version,
        )
