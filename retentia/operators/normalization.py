"""Normalize category spellings and group rare categories under a single label."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    try_element_at,
    when,
)

from retentia.functions.columns import column, nested_literal
from retentia.functions.kernels import standard_spelling
from retentia.functions.numbers import percent, window_total, sum_columns
from retentia.functions.text import null_to_label
from retentia.operators.frequencies import value_counts
from retentia.operators.joins import join_column_lookups
from retentia.operators.ordering import top_n_per_group
from retentia.runtime import materialize
from retentia.vocabulary import MISSING, OTHER_CATEGORY

MAX_CATEGORIES = 20
MIN_CATEGORY_ROWS = 50


def fit_category_mapping(
    df: DataFrame,
    columns: Sequence[str],
    max_categories: int = MAX_CATEGORIES,
    min_rows: int = MIN_CATEGORY_ROWS,
) -> DataFrame:
    """Return one row per ``column_name`` and raw ``category``, with its ``standard`` category and ``weight``.

    Case, accents, Unicode form and padding are normalized once per distinct value. Each column keeps
    its ``max_categories`` most frequent categories with at least ``min_rows`` rows, plus ``MISSING``.
    """
    counts_df = value_counts(df, columns)
    normalized_df = materialize(
        counts_df.withColumn("standard", _normalize_text(col("category")))
    )
    frequent_categories = nested_literal(
        _get_frequent_categories(normalized_df, max_categories, min_rows),
        "map<string,array<string>>",
    )
    standard = col("standard")
    is_frequent = array_contains(
        try_element_at(frequent_categories, "column_name"), standard
    )
    return normalized_df.withColumn(
        "standard",
        when(standard.isNull(), MISSING)
        .when(is_frequent, standard)
        .otherwise(OTHER_CATEGORY),
    )


def standardize_categories(
    df: DataFrame, mapping_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace the values in ``columns`` with their standard categories. Unseen values map to ``OTHER_CATEGORY``."""
    lookup_df = mapping_df.filter(col("standard") != OTHER_CATEGORY).select(
        "column_name", "category", "standard"
    )
    joined_df = join_column_lookups(
        df, lookup_df, {name: column(name) for name in columns}, "_standard"
    )
    replacements = {
        name: when(column(name).isNull(), MISSING).otherwise(
            null_to_label(column(f"{name}_standard"), OTHER_CATEGORY)
        )
        for name in columns
    }
    return joined_df.withColumns(replacements).drop(
        *(f"{name}_standard" for name in columns)
    )


def compute_category_distribution(mapping_df: DataFrame) -> DataFrame:
    """Return the row count, percentage of the column and number of raw spellings for each standard category."""
    totals_df = mapping_df.groupBy("column_name", "standard").agg(
        F.sum("weight").alias("row_count"), count("category").alias("spellings")
    )
    share_pct = percent("row_count", window_total("row_count", "column_name")).alias(
        "share_pct"
    )
    return totals_df.select(
        "column_name",
        col("standard").alias("category"),
        "row_count",
        share_pct,
        "spellings",
    )


def _get_frequent_categories(
    normalized_df: DataFrame, max_categories: int, min_rows: int
) -> dict[str, list[str]]:
    totals_df = (
        normalized_df.filter("standard IS NOT NULL")
        .groupBy("column_name", "standard")
        .agg(*sum_columns("weight"))
    )
    frequent_df = totals_df.filter(col("weight") >= min_rows)
    top_df = top_n_per_group(
        frequent_df, ["column_name"], [desc("weight"), "standard"], max_categories
    )
    return dict(top_df.groupBy("column_name").agg(collect_list("standard")).collect())


def _normalize_text(text: Column) -> Column:
    @arrow_udf("string")
    def normalize(values: pa.Array) -> pa.Array:
        return pa.array(map(standard_spelling, values.to_pylist()), pa.string())

    return normalize(text)
