"""A text quality classifier on averaged subword embeddings (Joulin et al., "Bag of Tricks", 2016).

A text is represented by the mean embedding of its hashed words, word bigrams and character n-grams,
with each feature type weighted equally. A softmax layer maps that mean to class probabilities.
Training uses local SGD: tasks train on shards of the sample in parallel, and their models are
averaged after each epoch.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from retentia.llm.batches import (
    to_binary_array,
    select_id_and_text,
    from_binary_array,
    map_slices,
    offsets_to_run_ids,
)
from retentia.llm.labelled import sample_labelled_texts
from retentia.llm.subwords import hashed_features
from retentia.runtime import cached

QUALITY_THRESHOLD = 0.3

_NUM_CLASSES = 2
_SLICE_BYTES = 1 << 18
_ROWS_PER_SHARD = 1_000


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters for a model with ``2 ** bucket_bits`` embeddings of size ``dimensions``.

    Training uses at most ``max_labelled_rows`` texts and runs for ``passes`` epochs. Each shard of about
    1,000 texts takes ``steps_per_pass`` SGD steps per epoch, and ``learning_rate`` decays linearly to 0.
    """

    max_labelled_rows: int = 8_000
    bucket_bits: int = 17
    dimensions: int = 8
    gram_lengths: tuple[int, ...] = (2, 3, 4)
    passes: int = 3
    steps_per_pass: int = 3_000
    learning_rate: float = 4.0
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, and the softmax layer weights with the bias in the last row."""

    embeddings: np.ndarray
    output: np.ndarray
    settings: QualitySettings


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train on a bounded sample of ``labels`` (``doc_id``, ``label``; 1 means high quality).

    The result does not depend on how the input is partitioned. Without usable labels, the model
    scores every text 0.5.
    """
    sample = sample_labelled_texts(documents, labels, settings.max_labelled_rows)
    num_shards = math.ceil(sample.count() / _ROWS_PER_SHARD)
    init_range = 1 / settings.dimensions
    shape = (1 << settings.bucket_bits, settings.dimensions)
    embeddings = (
        np.random.default_rng(settings.seed)
        .uniform(-init_range, init_range, shape)
        .astype(np.float32)
    )
    model = QualityModel(
        embeddings,
        np.zeros((settings.dimensions + 1, _NUM_CLASSES), np.float32),
        settings,
    )
    if num_shards:
        hashed = sample.withColumn("text_hash", xxhash64("text"))
        sharded = hashed.repartitionById(
            num_shards, pmod("text_hash", lit(num_shards)).cast("int")
        )
        # Features are several times larger than their texts, so compute and cache them after the shuffle.
        with cached(_build_feature_bags(sharded, settings)) as bags:
            for epoch in range(settings.passes):
                model = _train_averaged_epoch(bags, model, epoch)
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the text as a whole is high quality.

    Each input row produces one output row regardless of its id, and other columns are ignored. A null
    or blank text maps to the zero vector, so its score depends only on the bias. No shuffle is needed.
    """
    # The output layer is linear, so apply it once per embedding instead of to each text's mean embedding.
    *weights, bias = (model.output[:, 1] - model.output[:, 0]).tolist()
    margins = documents.sparkSession.sparkContext.broadcast(
        model.embeddings @ np.array(weights)
    )
    settings = model.settings

    def score_batch(batch: pa.RecordBatch) -> dict:
        feature_groups = hashed_features(
            batch["text"].to_pylist(), settings.bucket_bits, settings.gram_lengths
        )
        means = [
            np.bincount(offsets_to_run_ids(offsets), margins.value[buckets], len(batch))
            / np.maximum(np.diff(offsets), 1)
            for buckets, offsets in feature_groups
        ]
        return {
            "doc_id": batch["doc_id"],
            "score": (1 + np.tanh((bias + np.mean(means, axis=0)) / 2)) / 2,
        }

    return map_slices(
        select_id_and_text(documents),
        score_batch,
        "doc_id long, score double",
        max_bytes=_SLICE_BYTES,
    )


def _build_feature_bags(sample: DataFrame, settings: QualitySettings) -> DataFrame:
    """Convert each text to its distinct hash buckets and their weights in the mean embedding."""

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        feature_groups = list(
            hashed_features(
                batch["text"].to_pylist(), settings.bucket_bits, settings.gram_lengths
            )
        )
        keys = np.concatenate(
            [
                (offsets_to_run_ids(offsets) << settings.bucket_bits) | buckets
                for buckets, offsets in feature_groups
            ]
        )
        weights = np.concatenate(
            [
                1 / np.diff(offsets)[offsets_to_run_ids(offsets)]
                for _, offsets in feature_groups
            ]
        ) / len(feature_groups)
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        offsets = np.searchsorted(
            unique_keys >> settings.bucket_bits, np.arange(len(batch) + 1)
        )
        return {
            "text_hash": batch["text_hash"],
            "label": batch["label"],
            "buckets": to_binary_array(
                (unique_keys % (1 << settings.bucket_bits)).astype(np.int32), offsets
            ),
            "shares": to_binary_array(
                np.bincount(inverse, weights).astype(np.float32), offsets
            ),
        }

    schema = "text_hash long, label int, buckets binary, shares binary"
    return map_slices(sample, featurize_batch, schema, max_bytes=_SLICE_BYTES)


def _train_averaged_epoch(
    bags: DataFrame, model: QualityModel, epoch: int
) -> QualityModel:
    """Train one epoch on each partition of ``bags`` and average the resulting models."""
    broadcast_model = bags.sparkSession.sparkContext.broadcast(model)

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shard_batches := list(batches):
            shard = pa.Table.from_batches(shard_batches).sort_by("text_hash")
            local_model = _run_sgd_epoch(broadcast_model.value, shard, epoch)
            layers = {
                "embeddings": [local_model.embeddings.tobytes()],
                "output": [local_model.output.tobytes()],
            }
            yield pa.record_batch(
                {"first_hash": shard["text_hash"][:1].to_numpy(), **layers}
            )

    shard_models = sorted(
        bags.mapInArrow(
            train_partition, "first_hash long, embeddings binary, output binary"
        ).collect()
    )
    broadcast_model.unpersist()
    embeddings, output = (
        np.mean([np.frombuffer(row[layer], np.float32) for row in shard_models], axis=0)
        for layer in ("embeddings", "output")
    )
    return QualityModel(
        embeddings.reshape(model.embeddings.shape),
        output.reshape(model.output.shape),
        model.settings,
    )


def _run_sgd_epoch(model: QualityModel, shard: pa.Table, epoch: int) -> QualityModel:
    """Run one epoch of SGD on the cross-entropy loss, one text per step."""
    settings = model.settings
    embeddings = model.embeddings.copy()
    output = model.output.copy()
    (buckets, offsets), (weights, _) = from_binary_array(
        shard["buckets"], np.int32
    ), from_binary_array(shard["shares"], np.float32)
    labels = shard["label"].to_numpy()
    order = np.resize(
        np.random.default_rng([settings.seed, epoch]).permutation(len(shard)),
        settings.steps_per_pass,
    )
    for step, row in enumerate(order):
        learning_rate = settings.learning_rate * (
            1 - (epoch + step / len(order)) / settings.passes
        )
        row_buckets = buckets[offsets[row] : offsets[row + 1]]
        row_weights = weights[offsets[row] : offsets[row + 1]]
        vectors = embeddings.take(row_buckets, axis=0)
        hidden = np.append(row_weights @ vectors, np.float32(1))
        logits = hidden @ output
        error = np.exp(logits - np.logaddexp.reduce(logits))
        error[labels[row]] -= 1
        embeddings[row_buckets] = vectors - np.outer(
            row_weights, learning_rate * (output[:-1] @ error)
        )
        # Normalize the dense layer's update, as it would diverge at the learning rate the sparse embeddings need.
        output -= np.outer(hidden, min(learning_rate, 1) * error / (hidden @ hidden))
    return QualityModel(embeddings, output, settings)
