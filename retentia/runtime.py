"""Spark runtime utilities: checkpointing, bounded collects and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from retentia.errors import RetentiaError, SettingsError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

Result = TypeVar("Result")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Only local sessions fall back
    to a temporary directory.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not is_local(spark):
            raise SettingsError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        scratch_dir = tempfile.mkdtemp(prefix="retentia-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory for the current run's temporary files."""
    return f"{get_shared_scratch_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def store(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as Parquet to the shared scratch directory and read them back.

    Prefer this to ``materialize`` for wide or large results: the files are several times smaller,
    and reads benefit from column pruning and predicate pushdown.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared scratch directory so the result survives executor loss.

    If adaptive query execution produced a single partition, ``coalesce(1)`` exposes that to the
    planner so downstream aggregations avoid a shuffle.
    """
    get_shared_scratch_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    return (
        checkpointed_df.coalesce(1)
        if is_single_partition(checkpointed_df)
        else checkpointed_df
    )


def is_single_partition(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame has at most one partition."""
    return df.rdd.getNumPartitions() <= 1


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``rows`` to the driver, raising an error instead of truncating if they exceed ``max_rows``."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise RetentiaError(f"Expected at most {max_rows} rows of {description}.")
    return collected


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame through Arrow, so Spark knows its size and starts no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
