"""Scalable, exact per-group quantiles and moments of a numeric column.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in one task. To avoid that,
``value_distribution`` counts the rows per value and computes distributed running totals. The other
functions in this module are aggregate expressions over its output::

    value_distribution(df, ["region"], "fee").groupBy("region").agg(quantile(0.5), mean())
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from retentia.operators.ordering import with_running_totals


def value_distribution(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    extra_aggs: Sequence[Column] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group and distinct value, with its frequency as ``weight`` and running totals.

    Each input row has a weight of 1 unless a ``weight`` column is given. Null values are kept with
    zero weight. ``extra_aggs`` are computed in the same aggregation, so a report needs only one pass.
    """
    weight_expr = expr(f"sum(IF({value_col} IS NULL, 0, {weight or 1})) AS weight")
    counts_df = df.groupBy(*group_cols, col(value_col).alias("value")).agg(
        weight_expr, *extra_aggs
    )
    return with_running_totals(
        counts_df.withColumn("mass", expr("value * weight")),
        group_cols,
        ["value"],
        ["weight", "mass"],
    )


def quantile(fraction: float) -> Column:
    """Return the linearly interpolated value at position ``fraction * (n - 1)`` of the sorted values.

    The position uses decimal arithmetic, so a quantile that falls on a value equals that value exactly.
    """
    position = f"({fraction!r}BD * (weight_total - 1))"
    lower = f"min(IF(weight_through > floor({position}), value, NULL))"
    upper = f"min(IF(weight_through > ceil({position}), value, NULL))"
    upper_weight = f"max(double({position} % 1))"
    return expr(
        f"IF({lower} = {upper}, {lower}, {lower} * (1 - {upper_weight}) + {upper} * {upper_weight})"
    )


def mean() -> Column:
    """Return the mean, or null if there are no values."""
    return expr("try_divide(sum(mass), sum(weight))")


def standard_deviation() -> Column:
    """Return the sample standard deviation, or null if there are fewer than two values."""
    sum_of_squares = (
        "sum(weight * pow(value - try_divide(mass_total, weight_total), 2))"
    )
    return expr(f"sqrt(try_divide({sum_of_squares}, sum(weight) - 1))")
