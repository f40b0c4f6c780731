"""Helpers for temporarily overriding the shared SparkSession's configuration in tests."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from retentia.operators import joins
from retentia.runtime import session_settings

FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def large_table_paths(spark: SparkSession) -> Iterator[None]:
    """Force small tables through the large-table code paths: multiple partitions and salted shuffle joins."""
    with session_settings(
        spark, FORCE_SHUFFLE_CONF
    ), pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
        monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 0.5)
        yield
