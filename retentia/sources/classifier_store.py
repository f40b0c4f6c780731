"""Save and load churn classifiers together with their category encodings."""

import json
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from retentia.errors import ModelError
from retentia.operators.churn.predictors import Encoding
from retentia.operators.churn.segment_classifiers import Scorecard, SegmentClassifiers
from retentia.operators.churn.selection import TunedClassifier
from retentia.sources.filesystem import Location

METADATA_FILE = "classifier.json"


def save_segment_classifiers(
    spark: SparkSession, classifiers: SegmentClassifiers, path: str
) -> None:
    """Save the per-segment scorecards and the fallback scorecard as JSON."""
    (Location(spark, path) / METADATA_FILE).write_text(
        json.dumps(asdict(classifiers), indent=2)
    )


def load_segment_classifiers(spark: SparkSession, path: str) -> SegmentClassifiers:
    """Load classifiers saved by ``save_segment_classifiers``."""
    metadata = _read_metadata(spark, path)
    segment_scorecards = {
        int(cluster_id): Scorecard(**fields)
        for cluster_id, fields in metadata["own"].items()
    }
    return SegmentClassifiers(
        Scorecard(**metadata["fallback"]),
        segment_scorecards,
        metadata["segment_version"],
    )


def save_tuned_classifier(
    spark: SparkSession, classifier: TunedClassifier, path: str
) -> None:
    """Save the Spark ML model with its algorithm, hyperparameters, encoding and cross-validation score."""
    classifier_dir = Location(spark, path)
    PipelineModel([classifier.model]).write().overwrite().save(
        (classifier_dir / "model").claim()
    )
    metadata = {
        name: value for name, value in vars(classifier).items() if name != "model"
    }
    (classifier_dir / METADATA_FILE).write_text(
        json.dumps(metadata, indent=2, default=asdict)
    )


def load_tuned_classifier(spark: SparkSession, path: str) -> TunedClassifier:
    """Load a classifier saved by ``save_tuned_classifier``."""
    metadata = _read_metadata(spark, path)
    metadata["encoding"] = Encoding(**metadata["encoding"])
    return TunedClassifier(
        **metadata, model=PipelineModel.load((Location(spark, path) / "model").path)
    )


def _read_metadata(spark: SparkSession, path: str) -> dict:
    metadata_file = Location(spark, path) / METADATA_FILE
    if not metadata_file.exists():
        raise ModelError(f"No churn classifier is stored at {path}.")
    return json.loads(metadata_file.read_text())
