"""Helpers for escaping column names and embedding small lookup data in a query plan."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, from_json, lit


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so that spaces, dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return col(quoted(name))


def get_columns_by_type(df: DataFrame, *types: str) -> list[str]:
    """Return the names of the columns whose data type is in ``types``, in schema order."""
    return [name for name, data_type in df.dtypes if data_type in types]


def nested_literal(value: list | tuple | dict, data_type: str) -> Column:
    """Create a literal column of a nested type.

    Spark constant-folds it into a single object referenced by the generated code, so plans that differ
    only in these constants reuse the same compiled code.
    """
    return from_json(lit(json.dumps(value)), data_type)


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so that the optimizer does not inline it into downstream filters."""
    return explode(array(value))
