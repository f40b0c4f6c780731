"""A hash-bucketed Parquet table that supports key lookups without a full scan."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from retentia.operators.joins import broadcast_or_salted_join
from retentia.operators.selection import MAX_INLINE_VALUES
from retentia.runtime import store
from retentia.sources.filesystem import Location

ROWS_PER_BUCKET = 200_000

_BUCKET_COLUMN = "key_bucket"
_SCHEMA_FILE = "_schema"
_BUCKETS_FILE = "_buckets"


class BucketedTable:
    """A table partitioned by hash bucket of ``key`` and sorted by ``key``. Built only if no complete copy exists."""

    def __init__(
        self, spark: SparkSession, path: str, key: str, build: Callable[[], DataFrame]
    ):
        self._key, root = key, Location(spark, path)
        if not (root / _BUCKETS_FILE).exists():
            self._write(store(build()), root)
        self._buckets = int((root / _BUCKETS_FILE).read_text())
        schema = StructType.fromDDL((root / _SCHEMA_FILE).read_text())
        self._rows = spark.read.schema(schema).parquet(path)

    def join(self, keys_df: DataFrame) -> DataFrame:
        """Inner join with ``keys_df``, which must be cached or materialized and have one row per key.

        Partition pruning limits the scan to the matching buckets. For small key sets, a key filter is
        also pushed down so that Parquet can skip pages.
        """
        bucket_ids = [
            row[0]
            for row in keys_df.select(self._bucket_of(self._buckets))
            .distinct()
            .collect()
        ]
        pruned_df = self._rows.filter(col(_BUCKET_COLUMN).isin(bucket_ids)).drop(
            _BUCKET_COLUMN
        )
        keys = [row[0] for row in keys_df.select(self._key).take(MAX_INLINE_VALUES + 1)]
        if len(keys) <= MAX_INLINE_VALUES:
            pruned_df = pruned_df.filter(col(self._key).isin(keys))
        return broadcast_or_salted_join(pruned_df, keys_df, [self._key], "inner")

    def _bucket_of(self, buckets: int) -> Column:
        return pmod(F.hash(self._key), lit(buckets))

    def _write(self, df: DataFrame, root: Location) -> None:
        num_buckets = max(math.ceil(df.count() / ROWS_PER_BUCKET), 1)
        # Unlike repartition, the rebalance hint lets Spark split a partition skewed by a hot key.
        bucketed_df = df.withColumn(_BUCKET_COLUMN, self._bucket_of(num_buckets)).hint(
            "rebalance", _BUCKET_COLUMN
        )
        bucketed_df.sortWithinPartitions(_BUCKET_COLUMN, self._key).write.parquet(
            root.claim(), "overwrite", _BUCKET_COLUMN
        )
        (root / _SCHEMA_FILE).write_text(bucketed_df.schema.toDDL())
        (root / _BUCKETS_FILE).write_text(str(num_buckets))
