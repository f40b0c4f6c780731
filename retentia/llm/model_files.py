"""Save and load lexicons, quality models and vector indexes so later runs can reuse them without refitting.

Each folder holds one model: ``arrays.npz`` if it has arrays, ``postings`` if it is an index, and
``model.json``, which is written last and acts as the completion marker. None of these contains
executable code. Saving to an existing folder raises an error instead of overwriting it.
"""

import io
import json
from collections.abc import Mapping
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from retentia.errors import ModelError, SettingsError
from retentia.llm.centroids import CentroidGraph
from retentia.llm.neighbours import IndexSettings, VectorIndex
from retentia.llm.quality import QualityModel, QualitySettings
from retentia.llm.toxicity import Lexicon
from retentia.sources.filesystem import Location

_DESCRIPTION = "model.json"
_ARRAYS = "arrays.npz"
_POSTINGS = "postings"
_LEXICON = "lexicon"
_QUALITY_MODEL = "quality model"
_INDEX = "vector index"


def save_lexicon(spark: SparkSession, lexicon: Lexicon, folder: str) -> None:
    """Save terms, weights and exceptions as human-readable, editable JSON."""
    _write(require_unused_folder(spark, folder), _LEXICON, asdict(lexicon))


def load_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """Load the lexicon from ``folder``."""
    metadata = _read_fields(Location(spark, folder), _LEXICON)
    return Lexicon(metadata["weights"], tuple(metadata["exceptions"]), metadata["bias"])


def save_quality_model(spark: SparkSession, model: QualityModel, folder: str) -> None:
    """Save both model layers along with the settings used for feature hashing."""
    layers = {"embeddings": model.embeddings, "output": model.output}
    _write(
        require_unused_folder(spark, folder),
        _QUALITY_MODEL,
        {"settings": asdict(model.settings)},
        layers,
    )


def load_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Load the quality model from ``folder``."""
    location = Location(spark, folder)
    raw_settings = _read_fields(location, _QUALITY_MODEL)["settings"]
    settings = QualitySettings(
        **{**raw_settings, "gram_lengths": tuple(raw_settings["gram_lengths"])}
    )
    return QualityModel(**_read_arrays(location), settings=settings)


def save_index(spark: SparkSession, index: VectorIndex, folder: str) -> None:
    """Save the centroid graph and tuned search parameters. The executors write the postings as Parquet."""
    location = require_unused_folder(spark, folder)
    index.postings.write.parquet(str(location / _POSTINGS), compression="zstd")
    metadata = {
        "probes": index.probes,
        "prune_ratio": index.prune_ratio,
        "settings": asdict(index.settings),
    }
    _write(location, _INDEX, metadata, asdict(index.graph))


def load_index(spark: SparkSession, folder: str) -> VectorIndex:
    """Load the vector index from ``folder``. Only the centroid graph is read into memory."""
    location = Location(spark, folder)
    metadata = _read_fields(location, _INDEX)
    postings = spark.read.parquet(str(location / _POSTINGS))
    graph = CentroidGraph(**_read_arrays(location))
    return VectorIndex(
        postings,
        graph,
        metadata["probes"],
        metadata["prune_ratio"],
        IndexSettings(**metadata["settings"]),
    )


def require_unused_folder(spark: SparkSession, folder: str) -> Location:
    """Return the location of ``folder``, raising ``SettingsError`` if it already exists."""
    location = Location(spark, folder)
    if location.exists():
        raise SettingsError(f"{folder} exists already. Name a new folder.")
    return location


def _write(
    folder: Location,
    kind: str,
    metadata: Mapping,
    arrays: Mapping[str, np.ndarray] | None = None,
) -> None:
    if arrays:
        buffer = io.BytesIO()
        np.savez(buffer, **arrays)
        (folder / _ARRAYS).write_bytes(buffer.getvalue())
    (folder / _DESCRIPTION).write_text(
        json.dumps({"kind": kind, **metadata}, ensure_ascii=False, indent=2)
    )


def _read_fields(folder: Location, kind: str) -> dict:
    metadata_file = folder / _DESCRIPTION
    metadata = json.loads(metadata_file.read_text()) if metadata_file.exists() else {}
    if metadata.get("kind") != kind:
        raise ModelError(f"{folder} holds no complete {kind}.")
    return metadata


def _read_arrays(folder: Location) -> dict[str, np.ndarray]:
    with np.load(
        io.BytesIO((folder / _ARRAYS).read_bytes()), allow_pickle=False
    ) as arrays:
        return dict(arrays)
