"""Rules for merging incremental loads into a table. Results do not depend on how the rows are batched."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from retentia.functions.numbers import sum_columns


@dataclass(frozen=True)
class MergeRule:
    """A rule for merging rows with the same ``keys``. It is plain data, so it can be persisted with the table."""

    rule: str
    keys: Sequence[str] = ()

    def __call__(self, df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in self.keys]
        if self.rule == "sum":
            return df.groupBy(*self.keys).agg(*sum_columns(*value_cols))
        if self.rule == "greatest":
            return (
                df.groupBy(*self.keys)
                .agg(F.max(struct(*value_cols)).alias("winner"))
                .select(*self.keys, "winner.*")
            )
        return df


KEEP_ALL = MergeRule("keep")
# Each load is a full snapshot of the table.
KEEP_LATEST = MergeRule("latest")


def sum_by_key(*keys: str) -> MergeRule:
    """Return a rule that aggregates to one row per key by summing all non-key columns."""
    return MergeRule("sum", keys)


def max_by_key(*keys: str) -> MergeRule:
    """Return a rule that keeps the greatest row per key, comparing non-key columns in order with nulls lowest."""
    return MergeRule("greatest", keys)
