"""Word shingling of a corpus, with a global shingle order by ascending document frequency.

Each shingle is identified by a 64-bit hash. There are about as many shingles as words in the corpus, so
for the single shuffle that counts them they are packed into binary blocks, one per input batch and hash
partition (``share``). Shingles that occur in only one document, usually the vast majority, are then dropped.
"""

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from retentia.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    map_slices,
    mix64,
    offsets_to_run_ids,
    run_offsets,
)
from retentia.llm.id_sets import IdSet
from retentia.operators.joins import SPLITS_PER_TASK
from retentia.runtime import session_settings, get_shuffle_partitions, store

SHINGLES_PER_TASK = 1_000_000
PARITY_WORDS = 8

# Shingles found in several sampled documents are hot keys that would skew a single task. They are
# partitioned by document id instead, and ordered by their frequency estimated from the sample. Any
# order yields the same similar pairs, so results do not depend on the sample.
HOT_SAMPLE = 0.002
HOT_SHINGLE_MIN_SAMPLE_DOCS = 4
MAX_HOT_SHINGLES = 500_000

# A gram is a shingle's global sort key: its frequency class followed by the high bits of its hash.
_HASH_BITS = 57
_MAX_FREQUENCY_CLASS = 63

# Ids are hashed before partitioning with one Lehmer RNG step, which Spark and NumPy compute identically.
_ID_MODULUS, _ID_FACTOR = 2**31 - 1, 950_706_376

_BLOCK_SCHEMA = "share int, values binary, doc_ids binary"
_SHINGLE_SET_SCHEMA = (
    "doc_id long, n_shingles long, grams array<long>, parities array<long>"
)
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, and the per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    yields a single shingle of all its words, and a text without words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    text_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
    n_words = np.bincount(text_indices, minlength=len(texts))

    # Zero-pad each text so that short texts still fill one shingle.
    padded = np.zeros(len(text_indices) + (len(texts) + 1) * width, np.uint64)
    padded[np.arange(len(text_indices)) + text_indices * width] = word_hashes[
        encoded.indices.to_numpy()[is_word]
    ]
    hashes = padded[:-width]
    for shift in range(1, width):
        hashes = mix64(hashes) + padded[shift : shift - width]
    hashes = mix64(hashes)

    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    starts = lengths_to_offsets(n_words + width)[:-1]
    shingles = np.concatenate(
        [
            np.sort(hashes[start : start + n])
            for start, n in zip(starts, n_shingles, strict=True)
        ]
    )
    text_indices = offsets_to_run_ids(lengths_to_offsets(n_shingles))
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return shingles[is_first], lengths_to_offsets(
        np.bincount(text_indices[is_first], minlength=len(texts))
    )


def compute_set_digests(texts: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and a 128-bit ``digest`` of each document's shingle set."""

    def digest_batch(batch: pa.RecordBatch) -> dict:
        hashes, offsets = shingle_sets(batch["text"], width)
        digests = [
            hashlib.sha256(doc_hashes).digest()[:16]
            for doc_hashes in np.split(hashes, offsets[1:-1])
        ]
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "digest": digests,
        }

    return map_slices(
        texts, digest_batch, "doc_id long, n_shingles long, digest binary"
    )


def find_shared_grams(
    texts: DataFrame, duplicate_ids: IdSet, min_overlaps: DataFrame, width: int
) -> DataFrame:
    """Materialize ``doc_id``, ``n_shingles`` and the sorted ``grams`` that also occur in another document.

    Documents in ``duplicate_ids`` are skipped. For each remaining document, ``min_overlaps`` provides
    ``n_shingles`` and ``least_shared``, the minimum overlap needed to be similar to another document.
    Documents with fewer shared grams are dropped. ``parities`` is a bitmap in which each gram flips one
    bit, so the Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    spark = texts.sparkSession
    total_shingles = min_overlaps.agg(F.sum("n_shingles")).first()[0] or 0
    n_partitions = max(
        math.ceil(total_shingles / SHINGLES_PER_TASK),
        min(get_shuffle_partitions(spark), math.ceil(total_shingles / 100_000)),
        1,
    )
    deduplicated = duplicate_ids.others(texts)
    sample = duplicate_ids.others(texts.sample(HOT_SAMPLE, seed=0))
    hot = spark.sparkContext.broadcast(_find_hot_shingles(sample, width))

    def group_by_partition(df: DataFrame) -> GroupedData:
        return df.repartitionById(
            min(n_partitions, SPLITS_PER_TASK * get_shuffle_partitions(spark)), "share"
        ).groupBy("share")

    shingle_blocks = map_slices(
        deduplicated,
        lambda batch: _partition_shingles(batch, width, hot.value, n_partitions),
        _BLOCK_SCHEMA,
    )
    gram_blocks = group_by_partition(shingle_blocks).applyInArrow(
        lambda blocks: _count(blocks, hot.value, n_partitions), _BLOCK_SCHEMA
    )
    doc_partitions = min_overlaps.withColumn(
        "share", _document_partition(col("doc_id"), n_partitions).cast("int")
    )
    gram_sets = (
        group_by_partition(gram_blocks)
        .cogroup(group_by_partition(doc_partitions))
        .applyInArrow(_collect_document_grams, _SHINGLE_SET_SCHEMA)
    )
    # The shingle shuffle is by far the largest, and its files are not needed once the result is materialized.
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        return store(gram_sets)


def _partition_shingles(
    batch: pa.RecordBatch, width: int, hot: pa.Table, shares: int
) -> dict:
    """Partition shingles for counting: hot shingles by document id, all others by hash."""
    hashes, offsets = shingle_sets(batch["text"], width)
    doc_ids = batch["doc_id"].to_numpy()[offsets_to_run_ids(offsets)]
    partition_keys = np.where(
        _lookup_frequency_estimates(hashes, hot) > 0,
        mix64(doc_ids.astype(np.uint64)),
        hashes,
    )
    return _pack_blocks(partition_keys % shares, hashes, doc_ids)


def _count(blocks: pa.Table, hot: pa.Table, shares: int) -> pa.Table:
    """Count document frequencies, encode the shared shingles as grams and partition them by document id."""
    hashes, doc_ids = _unpack_blocks(blocks)
    hash_indices = pa.array(hashes).dictionary_encode().indices.to_numpy()
    estimates = _lookup_frequency_estimates(hashes, hot)
    frequency = np.where(
        estimates > 0, estimates, np.bincount(hash_indices)[hash_indices]
    )
    frequency_classes = np.minimum(2 * np.log2(frequency), _MAX_FREQUENCY_CLASS)
    is_shared = frequency_classes > 0
    grams = (frequency_classes[is_shared].astype(np.uint64) << _HASH_BITS) | (
        hashes[is_shared] >> (64 - _HASH_BITS)
    )
    return pa.table(
        _pack_blocks(
            _document_partition(doc_ids[is_shared], shares), grams, doc_ids[is_shared]
        )
    )


def _collect_document_grams(blocks: pa.Table, sizes: pa.Table) -> pa.Table:
    """Collect the sorted grams and parity bitmap of each document with at least ``least_shared`` grams."""
    grams, doc_ids = _unpack_blocks(blocks)
    order = np.argsort(doc_ids, kind="stable")
    starts, ends = (
        np.searchsorted(doc_ids[order], sizes["doc_id"].to_numpy(), side)
        for side in ("left", "right")
    )
    is_candidate = ends - starts >= sizes["least_shared"].to_numpy()
    spans = zip(starts[is_candidate], ends[is_candidate], strict=True)
    gram_sets = [
        np.sort(grams[order[start:end]]).view(np.int64) for start, end in spans
    ]
    return (
        sizes.filter(is_candidate)
        .select(["doc_id", "n_shingles"])
        .append_column("grams", pa.array(gram_sets, pa.list_(pa.int64())))
        .append_column(
            "parities",
            pa.array(list(map(_parity_bitmap, gram_sets)), pa.list_(pa.int64())),
        )
    )


def _find_hot_shingles(sample: DataFrame, width: int) -> pa.Table:
    """Return the ``hash`` of each hot shingle and an ``estimate`` of its document frequency."""

    def count_shingles(batch: pa.RecordBatch) -> dict:
        hashes, doc_counts = np.unique(
            shingle_sets(batch["text"], width)[0], return_counts=True
        )
        return {"hash": hashes.view(np.int64), "documents": doc_counts}

    partial_counts = map_slices(sample, count_shingles, "hash long, documents long")
    counts = partial_counts.groupBy("hash").agg(F.sum("documents").alias("documents"))
    hot_shingles = counts.filter(
        col("documents") >= HOT_SHINGLE_MIN_SAMPLE_DOCS
    ).orderBy(desc("documents"))
    estimate = (col("documents") / HOT_SAMPLE).alias("estimate")
    return hot_shingles.limit(MAX_HOT_SHINGLES).select("hash", estimate).toArrow()


def _parity_bitmap(grams: np.ndarray) -> np.ndarray:
    n_bits = 64 * PARITY_WORDS
    return np.packbits(np.bincount(grams % n_bits, minlength=n_bits) % 2).view(np.int64)


def _document_partition[Ids: (Column, np.ndarray)](doc_ids: Ids, shares: int) -> Ids:
    """Return the partition in which each document's grams are collected."""
    return (doc_ids % _ID_MODULUS + _ID_MODULUS) * _ID_FACTOR % _ID_MODULUS % shares


def _lookup_frequency_estimates(hashes: np.ndarray, hot: pa.Table) -> np.ndarray:
    """Return the estimated document frequency of each shingle, or 0 if it is not hot."""
    return (
        hot["estimate"]
        .take(pc.index_in(hashes.view(np.int64), hot["hash"]))
        .fill_null(0)
        .to_numpy()
    )


def _pack_blocks(share: np.ndarray, values: np.ndarray, doc_ids: np.ndarray) -> dict:
    """Pack one block per partition, keeping each document's entries adjacent so its id compresses well in shuffles."""
    order = np.argsort(
        share.astype(np.min_scalar_type(share.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(share[order])
    return {
        "share": share[order[offsets[:-1]]].astype(np.int32),
        "values": to_binary_array(values[order], offsets),
        "doc_ids": to_binary_array(doc_ids[order], offsets),
    }


def _unpack_blocks(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (
        from_binary_array(blocks["values"], np.uint64)[0],
        from_binary_array(blocks["doc_ids"], np.int64)[0],
    )
