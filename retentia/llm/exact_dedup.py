"""Incremental exact deduplication of a corpus ingested in batches.

Each batch writes an immutable snapshot: binary fuse filters over the hash keys of its new texts, and
buckets that map each key to its documents. Later batches are prefiltered with the fuse filters, only the
positives are looked up in the buckets, and only texts that share a key are fetched and compared byte by
byte. Keys only select candidates, so a hash collision costs time but never causes a false merge. Snapshots
store no text, and texts with a unique key are hashed but never compared or grouped.

Texts are compared after collapsing each run of ASCII whitespace to one space. Null is treated as empty.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    conv,
    lit,
    percentile_approx,
    regexp_replace,
    sha2,
    struct,
    substring,
)

from retentia.functions.columns import column
from retentia.llm.batches import map_slices, ship_library, text_or_empty
from retentia.llm.fuse_filter import FuseFilter, build_filter
from retentia.llm.id_sets import IdSet
from retentia.operators.joins import broadcast_or_salted_join, salted_join, union_tables
from retentia.runtime import new_scratch_path, get_shuffle_partitions, store

KEY_DIGITS = 15
KEYS_PER_FILTER = 1_000_000

_FILTER_SCHEMA = "shard int, shards int, seed long, segment_bits long, slots binary"
_BUCKET_SCHEMA = "key long, doc_id long"

EQUAL_TEXTS_SQL = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM normalized
WINDOW equal AS (PARTITION BY text)
"""


@dataclass(frozen=True)
class Snapshot:
    """The index that ``ingest_batch`` wrote to ``folder`` for ``documents``, which must not have changed since."""

    folder: str
    documents: DataFrame

    def filters(self) -> DataFrame:
        """Read the fuse filters, one per shard. Keys are sharded by ``key % shards``."""
        return self.documents.sparkSession.read.schema(_FILTER_SCHEMA).parquet(
            f"{self.folder}/filters"
        )

    def buckets(self) -> DataFrame:
        """Read the ``key`` and ``doc_id`` of each text first seen in this batch, sorted by key within each shard."""
        return self.documents.sparkSession.read.schema(_BUCKET_SCHEMA).parquet(
            f"{self.folder}/buckets"
        )


def ingest_batch(
    batch: DataFrame,
    prior_snapshots: Sequence[Snapshot],
    snapshot_folder: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``text_sha256`` and ``keep_id`` per row, and write a snapshot if ``snapshot_folder`` is set.

    ``keep_id`` is the id of the document with the same text in ``prior_snapshots``, or else the smallest
    id with that text in the batch. Rows with a null id are excluded from matching and get a null ``keep_id``.
    """
    digests = store(
        batch.select(col("doc_id").cast("long"), _text_digest().alias("text_sha256"))
    )
    keyed = digests.filter(col("doc_id").isNotNull()).withColumn("key", _key())
    key_counts = store(keyed.groupBy("key").count())
    hits = [
        _lookup_buckets(key_counts.select("key"), snapshot)
        for snapshot in prior_snapshots
    ]

    shared_keys = store(
        union_tables(df.select("key") for df in (key_counts.filter("count > 1"), *hits))
    )
    candidates = broadcast_or_salted_join(keyed, shared_keys, ["key"], "left_semi")
    sources = zip(
        (*(snapshot.documents for snapshot in prior_snapshots), batch),
        (*hits, candidates),
        strict=True,
    )
    texts = store(
        union_tables(
            _fetch_normalized_texts(df, ids).withColumn("age", lit(index))
            for index, (df, ids) in enumerate(sources)
        )
    )
    keep_ids = store(_resolve_keep_ids(texts, len(prior_snapshots)))

    matched = broadcast_or_salted_join(digests, keep_ids, ["doc_id", "text_sha256"])
    resolved = matched.withColumn("keep_id", coalesce("keep_id", "doc_id"))
    if snapshot_folder:
        new_entries = (
            resolved.filter("keep_id = doc_id")
            .select(_key().alias("key"), "doc_id")
            .distinct()
        )
        _write_snapshot(new_entries, key_counts.count(), snapshot_folder)
    return resolved


def deduplicate(documents: DataFrame, batches: int = 2) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` (smallest id with the same text), ``group_size``, ``kept`` and ``text_sha256`` per row.

    The corpus is ingested as ``batches`` id ranges; the batch count does not affect the result.
    Texts are compared in full regardless of length, and null equals empty. Repeated rows count toward
    ``group_size`` and get the same result. A row with a null id forms its own group and is kept.
    Other columns are ignored, and empty input produces empty output.
    """
    snapshots, batch_results = [], []
    *earlier_batches, last_batch = _split_by_id_range(documents, batches)
    for batch in earlier_batches:
        snapshot = Snapshot(new_scratch_path(documents.sparkSession, "snapshot"), batch)
        batch_results.append(ingest_batch(batch, snapshots, snapshot.folder))
        snapshots.append(snapshot)
    batch_results.append(ingest_batch(last_batch, snapshots))
    resolved = store(union_tables(batch_results))
    group_keys = ["keep_id", "text_sha256"]
    group_sizes = store(
        resolved.filter(col("keep_id").isNotNull())
        .groupBy(*group_keys)
        .count()
        .filter("count > 1")
    )
    return broadcast_or_salted_join(resolved, group_sizes, group_keys).selectExpr(
        "doc_id",
        "keep_id",
        "coalesce(count, 1) AS group_size",
        "doc_id <=> keep_id AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(documents: DataFrame, batches: int = 2) -> DataFrame:
    """Return the rows that ``deduplicate`` keeps, with all columns. A kept row that is repeated is returned once."""
    dedup_results = deduplicate(documents, batches)
    grouped_by_id = dedup_results.filter(col("doc_id").isNotNull()).groupBy("doc_id")
    affected_ids = store(
        grouped_by_id.agg(
            F.count("*").alias("rows"), F.max("kept").alias("kept")
        ).filter("rows > 1 OR NOT kept")
    )
    unaffected_rows = IdSet(affected_ids).others(documents)
    repeated_ids = affected_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unaffected_rows

    # A repeated id does not identify which of its rows to keep, so also match on the text digest.
    repeated_id_set = IdSet(repeated_ids)
    join_keys = ["doc_id", "text_sha256"]
    keys_to_keep = store(
        repeated_id_set.members(
            dedup_results.filter("kept").select(join_keys)
        ).distinct()
    )
    row_struct = struct(*map(column, documents.columns)).alias("row")
    repeated_rows = repeated_id_set.members(documents).select(
        "doc_id", _text_digest().alias("text_sha256"), row_struct
    )
    return unaffected_rows.union(
        broadcast_or_salted_join(repeated_rows, keys_to_keep, join_keys, "left_semi")
        .dropDuplicates(join_keys)
        .select("row.*")
    )


def _normalize_whitespace(text: str = "text") -> Column:
    """Collapse whitespace runs to one space. The pattern skips single spaces, the common case, to avoid copying."""
    return regexp_replace(
        text_or_empty(text), r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " "
    )


def _text_digest(text: str = "text") -> Column:
    return sha2(_normalize_whitespace(text), 256)


def _key() -> Column:
    return conv(substring("text_sha256", 1, KEY_DIGITS), 16, 10).cast("long")


def _split_by_id_range(documents: DataFrame, count: int) -> list[DataFrame]:
    """Split into approximately ``count`` batches by ascending id range. Null ids go in the first batch."""
    doc_id = col("doc_id")
    percentiles = [i / count for i in range(1, count)]
    boundaries = sorted(
        set(
            percentiles
            and documents.agg(percentile_approx(doc_id, percentiles)).first()[0]
            or []
        )
    )
    if not boundaries:
        return [documents]
    inner_ranges = [
        (doc_id > low) & (doc_id <= high) for low, high in pairwise(boundaries)
    ]
    return [
        documents.filter(predicate)
        for predicate in (
            doc_id.isNull() | (doc_id <= boundaries[0]),
            *inner_ranges,
            doc_id > boundaries[-1],
        )
    ]


def _write_snapshot(entries: DataFrame, n_keys: int, folder: str) -> None:
    spark = entries.sparkSession
    n_shards = max(
        math.ceil(n_keys / KEYS_PER_FILTER),
        min(get_shuffle_partitions(spark), math.ceil(n_keys / 4096)),
        1,
    )

    def build_shard_filter(shard: pa.Table) -> pa.Table:
        fuse_filter = build_filter(shard["key"].to_numpy())
        header = {
            "shard": shard["shard"][:1],
            "shards": pa.array([n_shards], pa.int32()),
        }
        return pa.table(
            {
                **header,
                **{name: [value] for name, value in fuse_filter._asdict().items()},
            }
        )

    ship_library(spark)
    sharded = (
        store(entries)
        .withColumn("shard", (col("key") % n_shards).cast("int"))
        .repartitionById(n_shards, "shard")
    )
    sharded.sortWithinPartitions("key").drop("shard").write.parquet(f"{folder}/buckets")
    sharded.drop("doc_id").groupBy("shard").applyInArrow(
        build_shard_filter, _FILTER_SCHEMA
    ).write.parquet(f"{folder}/filters")


def prefilter_keys(keys: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the subset of the distinct ``keys`` that pass the snapshot's fuse filters.

    Keys are joined to their shard's filter in blocks of bounded size, so each task needs only a few filters.
    """
    filters = snapshot.filters()
    n_shards = next((row["shards"] for row in filters.select("shards").take(1)), 1)
    n_blocks = n_shards * max(math.ceil(keys.count() / n_shards / KEYS_PER_FILTER), 1)

    def probe_filters(batch: pa.RecordBatch) -> dict:
        positives = []
        for fields, block in zip(
            batch.select(FuseFilter._fields).to_pylist(), batch["keys"], strict=True
        ):
            candidates = block.values.to_numpy()
            positives.append(candidates[FuseFilter(**fields).may_contain(candidates)])
        return {"key": np.concatenate(positives)}

    key_blocks = keys.groupBy((col("key") % n_blocks).alias("block")).agg(
        collect_list("key").alias("keys")
    )
    blocks_with_filters = key_blocks.withColumn(
        "shard", (col("block") % n_shards).cast("int")
    ).join(filters.hint("merge"), "shard")
    return map_slices(blocks_with_filters, probe_filters, "key long", sized_by="slots")


def _lookup_buckets(keys: DataFrame, snapshot: Snapshot) -> DataFrame:
    return store(
        broadcast_or_salted_join(
            snapshot.buckets(),
            store(prefilter_keys(keys, snapshot)),
            ["key"],
            "left_semi",
        )
    )


def _fetch_normalized_texts(documents: DataFrame, ids: DataFrame) -> DataFrame:
    selected = IdSet(ids).members(documents.select("doc_id", "text"))
    return selected.select(
        col("doc_id").cast("long"), _normalize_whitespace().alias("text")
    )


def _resolve_keep_ids(texts: DataFrame, batch_index: int) -> DataFrame:
    """Return the batch's ``doc_id``, ``text_sha256`` and ``keep_id``: the smallest id with identical text in the earliest batch.

    Duplicates are partially aggregated before the shuffle, then matched to their canonical row with a salted join.
    """
    canonical = texts.groupBy("text").agg(
        F.min(struct("age", "doc_id"))["doc_id"].alias("keep_id")
    )
    digest = sha2("text", 256)
    incoming = texts.filter(col("age") == batch_index).withColumn("text_sha256", digest)
    matched = salted_join(
        incoming,
        store(canonical.withColumn("text_sha256", digest)),
        ["text_sha256", "text"],
    )
    return matched.select("doc_id", "text_sha256", "keep_id").distinct()
