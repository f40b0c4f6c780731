"""Drift detection: the Kolmogorov-Smirnov test for numeric data, total variation distance for categorical data."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, try_divide, when

from retentia.functions.columns import nested_literal
from retentia.functions.kernels import ks_p_value
from retentia.functions.numbers import (
    nan_to_null,
    percent,
    round_half_even,
    window_total,
    sum_columns,
)
from retentia.operators.cluster_reports import fill_missing_clusters
from retentia.operators.frequencies import value_counts, with_placeholder_rows
from retentia.operators.joins import union_tables
from retentia.operators.ordering import with_running_totals
from retentia.runtime import materialize
from retentia.settings import DRIFT_SIGNIFICANCE, MAX_MIX_SHIFT, MIN_COVERAGE_PCT


def ks_test(
    samples_df: DataFrame, group_cols: Sequence[str], alpha: float = DRIFT_SIGNIFICANCE
) -> DataFrame:
    """Run a two-sided, two-sample KS test on ``value`` per group, splitting the samples by ``is_new``.

    Rows with a null or NaN in either column are excluded from both samples. The statistic is always
    exact. The p-value is exact up to 10,000 rows per sample and asymptotic above that. The results
    are null if either sample is empty.
    """
    cleaned_df = samples_df.select(
        *group_cols, "is_new", nan_to_null("value").alias("value")
    )
    counts_df = cleaned_df.groupBy(*group_cols, "value").agg(
        expr("count_if(value IS NOT NULL AND NOT is_new) AS older"),
        expr("count_if(value IS NOT NULL AND is_new) AS newer"),
    )
    cdf_diff = F.abs(
        try_divide("older_through", "older_total")
        - try_divide("newer_through", "newer_total")
    )
    results_df = (
        with_running_totals(counts_df, group_cols, ["value"], ["older", "newer"])
        .groupBy(*group_cols)
        .agg(
            F.sum("older").alias("reference_rows"),
            F.sum("newer").alias("new_rows"),
            F.max(cdf_diff).alias("statistic"),
        )
        .withColumn(
            "p_value", _ks_p_value_column("statistic", "reference_rows", "new_rows")
        )
    )
    return results_df.withColumns(
        {"p_value": round_half_even(col("p_value"), 6), "drift": col("p_value") < alpha}
    )


def category_drift(
    base_df: DataFrame, requests_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the total variation distance between ``requests_df`` and ``base_df`` for each feature.

    ``coverage_pct`` is the percentage of non-null request values whose category occurs in ``base_df``.
    """

    def count_categories(df: DataFrame, count_col: str) -> DataFrame:
        counts_df = with_placeholder_rows(
            value_counts(df, features).filter("category IS NOT NULL"), features
        )
        return counts_df.withColumnsRenamed(
            {"column_name": "feature", "weight": count_col}
        )

    combined_df = union_tables(
        [
            count_categories(base_df, "in_base"),
            count_categories(requests_df, "in_requests"),
        ]
    ).fillna(0)
    counts_df = materialize(
        combined_df.groupBy("feature", "category").agg(
            *sum_columns("in_base", "in_requests")
        )
    )
    totals_df = counts_df.groupBy("feature").agg(
        F.sum("in_base").alias("base_rows"), F.sum("in_requests").alias("requests")
    )
    stats_df = (
        counts_df.join(broadcast(totals_df), "feature")
        .groupBy("feature", "base_rows", "requests")
        .agg(
            expr(
                "sum(abs(double(in_base) * requests - double(in_requests) * base_rows)) AS gap"
            ),
            expr("sum(IF(in_base > 0, in_requests, 0)) AS known"),
        )
    )
    distance = expr("try_divide(gap, 2D * base_rows * requests)")
    coverage = when(col("base_rows") > 0, percent("known", "requests"))
    return stats_df.select(
        "feature",
        "base_rows",
        "requests",
        distance.alias("distance"),
        (distance > MAX_MIX_SHIFT).alias("drift"),
        coverage.alias("coverage_pct"),
        (coverage >= MIN_COVERAGE_PCT).alias("is_covered"),
    )


def daily_mix_drift(counts: DataFrame, base_sizes: Mapping[int, int]) -> DataFrame:
    """Compute the total variation distance between each day's cluster distribution and the baseline.

    ``counts`` holds ``requests`` per ``request_day`` and cluster. ``base_sizes`` maps every cluster
    in the model, including empty ones, to its contract count.
    """
    base_total = max(1, sum(base_sizes.values()))
    base_shares = nested_literal(
        {cluster: size / base_total for cluster, size in base_sizes.items()},
        "map<string,double>",
    )
    shares_df = fill_missing_clusters(
        counts, "request_day", list(base_sizes)
    ).withColumns(
        {
            "request_share": col("requests") / window_total("requests", "request_day"),
            "base_share": base_shares[col("cluster_id").cast("string")],
        }
    )
    distance = window_total(expr("abs(request_share - base_share)"), "request_day") / 2
    return shares_df.withColumn("day_distance", distance).withColumn(
        "alert", col("day_distance") > MAX_MIX_SHIFT
    )


def _ks_p_value_column(
    statistic_col: str, first_size_col: str, second_size_col: str
) -> Column:
    @arrow_udf("double")
    def p_value_udf(
        statistics: pa.Array, first_sizes: pa.Array, second_sizes: pa.Array
    ) -> pa.Array:
        inputs = zip(
            statistics.to_pylist(), first_sizes.to_pylist(), second_sizes.to_pylist()
        )
        return pa.array(
            [None if stat is None else ks_p_value(stat, n, m) for stat, n, m in inputs],
            pa.float64(),
        )

    return p_value_udf(statistic_col, first_size_col, second_size_col)
