"""Value counts for multiple columns in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get

from retentia.functions.columns import nested_literal, quoted
from retentia.runtime import create_local_dataframe


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count rows by ``keys``, ``column_name`` and ``category``, returning the count as ``weight``.

    Categories are the values cast to string, including null. Each row contributes 1, or the value
    of the ``weight`` column if one is given.
    """
    unpivoted = df.selectExpr(
        *keys, f"{weight or '1L'} AS weight", _posexplode_sql(columns)
    )
    counts = unpivoted.groupBy(*keys, "_place", "category").agg(
        F.sum("weight").alias("weight")
    )
    return counts.select(
        *keys, _column_name_from_position(columns), "category", "weight"
    )


def unpivot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` to the ``value_counts`` schema without a shuffle: one row per value, with ``weight`` 1."""
    return df.selectExpr(_posexplode_sql(columns)).select(
        _column_name_from_position(columns), "category", expr("1L AS weight")
    )


def with_placeholder_rows(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Append a zero-weight null row per column, so per-column summaries include columns with no counts."""
    placeholders = [(name, None, 0) for name in columns]
    schema = "column_name string, category string, weight bigint"
    return counts.unionByName(
        create_local_dataframe(counts.sparkSession, placeholders, schema)
    )


def _posexplode_sql(columns: Sequence[str]) -> str:
    values = ", ".join(f"string({quoted(name)})" for name in columns)
    return f"posexplode(CAST(array({values}) AS array<string>)) AS (_place, category)"


def _column_name_from_position(columns: Sequence[str]) -> Column:
    return get(nested_literal(list(columns), "array<string>"), "_place").alias(
        "column_name"
    )
